"""Byte-level BPE by way of a trie of the distinct words, for tokenizers that list their merges.

Cut a word anywhere: the tokens of its beginning are those of a shorter beginning and one more. So
each beginning needs to remember its last token only. The distinct words of some texts form a trie,
with a node for every beginning. A depth-first walk gives each node its last token, found from those
of the nodes above it. What several words share is thus encoded once, and the tokens of a word are
read off backwards from its end. The trie is kept as the sorted list of its words: from one word to
the next, the walk goes up to where they part and down again.

Two tokens may stand side by side if no merge would have crossed the border between them. Of all
tokens that a beginning ends in, exactly one may follow the last token of what is before it.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from scorekeep.llm.byte_bpe import SPLIT_PATTERN

MAX_CACHED_WORDS = 250_000
MAX_CACHED_LENGTH = 64
MAX_KNOWN_PAIRS = 400_000
CHARACTERS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 400
_PLAIN_MODEL = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": None}
_PLAIN_CUTTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_PLAIN_SPECIAL = {"single_word": False, "lstrip": False, "rstrip": False, "normalized": False}


def _has(settings: dict | None, wanted: dict) -> bool:
    return settings is not None and all(settings.get(key) == value for key, value in wanted.items())


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(others)}


@dataclass(frozen=True)
class MergeVocabulary:
    """Tokens in the order in which merges make them: first all bytes, then one token a merge.

    ``parts`` has the two tokens that each merge joins, ``ids`` the id of every token in the
    tokenizer's own numbering, and ``special`` the ids of strings that are cut out of texts first.
    """

    parts: list[tuple[int, int]]
    ids: list[int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str, special: bool = True) -> MergeVocabulary:
        """Read a tokenizer file (JSON). Without ``special``, special tokens in texts are plain text."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model, cutter, added = tokenizer["model"], tokenizer["pre_tokenizer"], tokenizer["added_tokens"]
        plain = _has(model, _PLAIN_MODEL) and _has(cutter, _PLAIN_CUTTER) and all(_has(token, _PLAIN_SPECIAL) for token in added)
        if not plain or tokenizer["normalizer"] or model.get("ignore_merges"):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        letters = byte_letters()
        made = dict(letters)
        parts, ids = [], [model["vocab"][letter] for letter in sorted(letters, key=letters.get)]
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            parts.append((made[left], made[right]))
            ids.append(model["vocab"][left + right])
            made[left + right] = len(ids) - 1
        if len(made) < len(ids):
            raise ValueError(f"several merges in {path} make the same token")
        return cls(parts, ids, {token["content"]: token["id"] for token in added} if special else {})

    @cached_property
    def entries(self) -> list[bytes]:
        """The bytes of every token."""
        entries = [bytes([i]) for i in range(256)]
        for left, right in self.parts:
            entries.append(entries[left] + entries[right])
        return entries

    def by_id(self) -> dict[int, bytes]:
        """The bytes that each id stands for, special tokens included."""
        return dict(zip(self.ids, self.entries, strict=True)) | {i: text.encode() for text, i in self.special.items()}


class TrieEncoder:
    """Token ids of texts; ids of short words are remembered up to a bounded number."""

    def __init__(self, vocabulary: MergeVocabulary):
        self._parts = [(0, 0)] * 256 + vocabulary.parts
        self._merges = {pair: 256 + i for i, pair in enumerate(vocabulary.parts)}
        self._packed_ids = [struct.pack("<i", i) for i in vocabulary.ids]
        # A token that its own bytes are not encoded to never occurs.
        occurs = [True] * 256
        for token, (left, right) in enumerate(vocabulary.parts, 256):
            occurs.append(occurs[left] and occurs[right] and self._may_follow(left, right, token))
        self._tokens = {entry: token for token, entry in enumerate(vocabulary.entries) if occurs[token]}
        lengths = [set() for _ in range(256)]
        for entry in self._tokens:
            lengths[entry[-1]].add(len(entry))
        self._lengths = list(map(sorted, lengths))
        self._sizes = list(map(len, vocabulary.entries))
        self._pairs: dict[int, bool] = {}
        self._cut = regex.compile(SPLIT_PATTERN).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        self._fixed = {text: struct.pack("<i", i) for text, i in vocabulary.special.items()}
        self._known = dict(self._fixed)

    def _may_follow(self, left: int, right: int, joint: int | None = None) -> bool:
        """Whether no merge crosses the border of two tokens, other than the one that makes ``joint``.

        Both tokens are taken apart again, the later merge first. At each step the parts at the
        border stood side by side until one of them was merged; a merge of these two that comes
        earlier would have crossed. Of equal merges the one further left comes first.
        """
        merge, parts = self._merges.get, self._parts
        left_until = right_until = len(parts)
        while True:
            crossing = merge((left, right))
            if crossing is not None and crossing != joint and crossing < left_until and crossing <= right_until:
                return False
            if left > right:
                left_until, left = left, parts[left][1]
            elif right > 255:
                right_until, right = right, parts[right][0]
            else:
                return True

    def _encode_words(self, words: list[str]) -> None:
        """Walk depth-first through the trie of some words and remember the ids of each."""
        tokens, lengths, sizes, pairs, count = self._tokens, self._lengths, self._sizes, self._pairs, len(self._sizes)
        if len(pairs) > MAX_KNOWN_PAIRS:
            pairs.clear()
        before, last = b"", [0]  # last token of every beginning of the word before
        for word, data in sorted(((word, word.encode()) for word in words), key=lambda both: both[1]):
            shared = 0
            for own, other in zip(data, before, strict=False):
                if own != other:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                # Most often the last token grows by a byte; else short tokens are likelier than long ones.
                for length in (sizes[last[-1]] + 1 if end > 1 else 1, *lengths[data[end - 1]]):
                    start = end - length
                    token = tokens.get(data[start:end]) if start >= 0 else None
                    if token is None:
                        continue
                    if start:
                        pair = last[start] * count + token
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = self._may_follow(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    break
            found, end = [], len(data)
            while end:
                found.append(self._packed_ids[last[end]])
                end -= sizes[last[end]]
            self._known[word] = b"".join(reversed(found))
            before = data

    def _words(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return self._cut(text)
        parts = self._special.split(text)
        return list(chain.from_iterable([part] if part in self._fixed else self._cut(part) for part in parts))

    def packed(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        split = list(map(self._words, texts))
        present = set(chain.from_iterable(split))
        if len(self._known) >= MAX_CACHED_WORDS:
            # Words that are in use now are likely to come again.
            self._known = {word: self._known[word] for word in present & self._known.keys()} | self._fixed
        new = present - self._known.keys()
        self._encode_words(list(new))
        packed = [b"".join(map(self._known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > MAX_CACHED_LENGTH:
                del self._known[word]
        return packed


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded size (or one longer text)."""
    portion, size = [], 0
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(start, ROWS_AT_ONCE).to_pylist():
            text = text or ""
            if portion and (size + len(text) > CHARACTERS_AT_ONCE or len(portion) == ROWS_AT_ONCE):
                yield portion
                portion, size = [], 0
            portion.append(text)
            size += len(text)
    if portion:
        yield portion


def encode(docs: DataFrame, vocabulary: MergeVocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column; null and empty texts have none.

    The column ``ids`` is replaced if it exists; all others, and repeated rows, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = TrieEncoder(shared.value).packed
        for texts in batches:
            made = [own for portion in portions(texts) for own in packed(portion)]
            ends = np.cumsum([0, *(len(own) // 4 for own in made)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(made), "<i4")))

    return docs.withColumn(ids, F.arrow_udf(run, ArrayType(IntegerType()))(F.col(text).cast("string")))


def decoded(ids: str | Column, vocabulary: MergeVocabulary) -> Column:
    """The text that an array column of ids stands for; null and empty arrays give an empty one.

    Bytes that are no text, as where ids were cut within a character, become U+FFFD.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary.by_id())

    def run(lists: pa.Array) -> pa.Array:
        entry, made = shared.value.__getitem__, []
        for start in range(0, max(len(lists), 1), ROWS_AT_ONCE):
            some = lists.slice(start, ROWS_AT_ONCE)
            values, ends = some.values.to_numpy(), some.offsets.to_numpy()
            rows = (values[a:b].tolist() for a, b in pairwise(ends))
            made.append(pa.array([b"".join(map(entry, row)).decode("utf-8", "replace") for row in rows], pa.string()))
        return pa.concat_arrays(made)

    return F.arrow_udf(run, StringType())(ids)
