"""Aligns the tokens of two tokenizers and finds out which of them usually go together.

Both tokenizers cut the same bytes. Each token is looked up in the other side's tokens of its document
by an as-of join: the last one that starts at or before its own start covers it. Done in both directions,
this finds every pair of tokens that share a byte, as one of the two starts within the other. Where
both sides end a token at the same byte, a group ends: the smallest stretches that both sides
cut in whole tokens.

How often two tokens meet is counted over all documents. The counts then return to the documents in
portions of a fixed size, one after the other, so that no task ever holds more of them.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.byte_bpe import SPLIT_PATTERN
from scorekeep.llm.tables import saved
from scorekeep.llm.trie_bpe import MAX_CACHED_LENGTH, MAX_CACHED_WORDS, MergeVocabulary, portions

MOST_PAIRS_AT_ONCE = 2_000_000
_LINKS = "array<struct<a: int, b: int, times: int>>"
_ALIGNED = f"row_id long, doc_id long, n_a long, n_b long, n_groups long, groups string, links {_LINKS}"
_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups", pa.string()),
        ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
    ]
)


class MergeEncoder:
    """Ids by a merge vocabulary; the names of special tokens in texts are plain text."""

    def __init__(self, vocabulary: MergeVocabulary):
        ranks = {entry: rank for rank, entry in enumerate(vocabulary.entries)}
        self._encode_short, self._encode_part = (
            tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLIT_PATTERN, "(?s).+")
        )
        self._cut = regex.compile(SPLIT_PATTERN).findall
        self._ids = vocabulary.ids

    def _encode(self, text: str) -> list[int]:
        if len(text) <= MAX_CACHED_LENGTH:
            return self._encode_short(text)
        # The library can't split millions of blanks in a row, so long texts are split first.
        return list(chain.from_iterable(map(self._encode_part, self._cut(text))))

    def packed(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as 32-bit integers."""
        number = self._ids.__getitem__
        return [struct.pack(f"<{len(ranks)}i", *map(number, ranks)) for ranks in map(self._encode, texts)]


class PieceEncoder:
    """Ids by a sentencepiece model, which puts a space before each text and writes it as U+2581."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        pieces = list(map(self._model.id_to_piece, ids))
        self.entries = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, pieces, strict=True)
        ]
        # Whether a piece may go on past a space that follows another character.
        self.crosses_words = any(re.search("[^▁]▁", piece) for piece in pieces)
        self._space = [self._model.piece_to_id("▁")]

    def packed(self, texts: list[str]) -> list[bytes | None]:
        """Ids of texts that begin with a space, as 32-bit integers; None where their bytes are not those of the text."""
        encoded = [ids or self._space for ids in self._model.encode([text[1:] for text in texts], num_threads=1)]
        entry = self.entries.__getitem__
        return [
            struct.pack(f"<{len(ids)}i", *ids) if b"".join(map(entry, ids)) == text.encode() else None
            for text, ids in zip(texts, encoded, strict=True)
        ]


class _Segments:
    """Ids of both sides, looked up by segments of a text that neither side's tokens cross.

    A segment begins with a space after a character that is no white space. Ids of short ones are remembered.
    """

    def __init__(self, a: MergeEncoder, b: PieceEncoder):
        self._a, self._b = a, b
        self._words, self._spaces = re.compile(" +[^ ]*").findall, re.compile(r"[^\S ] ").search
        self._cut = re.compile(r"(?<=\S)(?= )").split
        self._known_a: dict[str, bytes] = {}
        self._known_b: dict[str, bytes | None] = {}

    def _split(self, text: str) -> list[str]:
        if self._b.crosses_words:
            return [text]
        return self._cut(text) if self._spaces(text) else self._words(text)

    def packed(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of a space and each text on both sides; none for empty texts and those that side B can't give back."""
        split = [self._split(f" {text}") if text else [] for text in texts]
        present = set().union(*split)
        if len(self._known_a) >= MAX_CACHED_WORDS:
            kept = present & self._known_a.keys()
            self._known_a, self._known_b = ({segment: known[segment] for segment in kept} for known in (self._known_a, self._known_b))
        new = list(present - self._known_a.keys())
        self._known_a.update(zip(new, self._a.packed(new), strict=True))
        self._known_b.update(zip(new, self._b.packed(new), strict=True))
        a, b = [], []
        for segments in split:
            theirs = list(map(self._known_b.__getitem__, segments))
            usable = None not in theirs
            a.append(b"".join(map(self._known_a.__getitem__, segments)) if usable else b"")
            b.append(b"".join(theirs) if usable else b"")
        for segment in new:
            if len(segment) > MAX_CACHED_LENGTH:
                del self._known_a[segment], self._known_b[segment]
        return a, b


@dataclass
class _Side:
    """The tokens of one tokenizer in some texts: their ids, documents and start bytes."""

    ids: np.ndarray
    document: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, packed: list[bytes], lengths: np.ndarray) -> _Side:
        ids = np.frombuffer(b"".join(packed), "<i4")
        sizes = lengths[ids]
        document = np.repeat(np.arange(len(packed)), [len(own) // 4 for own in packed])
        return cls(ids, document, np.cumsum(sizes) - sizes)

    def covering(self, other: _Side) -> np.ndarray:
        """The other side's token at the start of each token of this one."""
        tokens = pd.DataFrame({"document": other.document, "start": other.start, "token": np.arange(len(other.ids))})
        own = pd.DataFrame({"document": self.document, "start": self.start})
        return pd.merge_asof(own, tokens, on="start", by="document")["token"].to_numpy()


class Aligner:
    """Alignments of texts, by vocabularies of which one encodes a space and the text, the other adds it."""

    def __init__(self, a: MergeVocabulary, b: bytes):
        entries, pieces = a.by_id(), PieceEncoder(b)
        self._segments = _Segments(MergeEncoder(a), pieces)
        self._a_lengths = np.zeros(max(entries) + 1, np.int64)
        self._a_lengths[list(entries)] = list(map(len, entries.values()))
        self._b_lengths = np.array(list(map(len, pieces.entries)))
        self._numbers = max(len(self._a_lengths), len(self._b_lengths))
        # Every id as it is written after a comma, as the first of a group, and as the group's first of side B.
        self._written = [f"{mark}{i}" for mark in ",;|" for i in range(self._numbers)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], pa.Array]:
        """Tokens of both sides, groups, groups as text and links of each text."""
        ours, theirs = self._segments.packed(texts)
        a, b = _Side.of(ours, self._a_lengths), _Side.of(theirs, self._b_lengths)
        if not len(a.ids):
            none = np.zeros(len(texts), np.int64)
            return none, none, none, [""] * len(texts), _links(none[:0], none[:0], none[:0], none[:0], len(texts))
        over_a, over_b = a.covering(b), b.covering(a)
        first_a, first_b = a.start == b.start[over_a], b.start == a.start[over_b]
        within = np.flatnonzero(~first_b)  # starts inside a token of side A, so only this side finds the pair
        pairs = np.concatenate([np.arange(len(a.ids)), over_b[within]]), np.concatenate([over_a, within])
        keys = (a.document[pairs[0]] * self._numbers + a.ids[pairs[0]]) * self._numbers + b.ids[pairs[1]]
        keys, times = np.unique(keys, return_counts=True)
        documents, a_ids, b_ids = keys // self._numbers**2, keys // self._numbers % self._numbers, keys % self._numbers
        count = lambda of: np.bincount(of, minlength=len(texts))
        return (
            count(a.document),
            count(b.document),
            count(a.document[first_a]),
            self._groups(a, b, first_a, first_b, len(texts)),
            _links(documents, a_ids, b_ids, times, len(texts)),
        )

    def _groups(self, a: _Side, b: _Side, first_a: np.ndarray, first_b: np.ndarray, texts: int) -> list[str]:
        """Groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        # In writing, the tokens of side B in earlier groups come before a token of side A, and so on.
        before_a = np.flatnonzero(first_b)[np.cumsum(first_a) - 1]
        before_b = np.append(np.flatnonzero(first_a), len(a.ids))[np.cumsum(first_b)]
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + before_a] = a.ids + first_a * self._numbers
        order[np.arange(len(b.ids)) + before_b] = b.ids + first_b * 2 * self._numbers
        ends = np.cumsum(np.bincount(np.concatenate([a.document, b.document]), minlength=texts)).tolist()
        written = self._written.__getitem__
        return ["".join(map(written, order[start:end].tolist()))[1:] for start, end in pairwise([0, *ends])]


def _links(documents: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray, texts: int) -> pa.Array:
    ends = np.cumsum(np.r_[0, np.bincount(documents, minlength=texts)])
    links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)


def align(docs: DataFrame, a: MergeVocabulary, b: bytes) -> DataFrame:
    """Align the tokens of every whole text: side A by a merge vocabulary, side B by a sentencepiece model.

    Both sides encode a space and the text. Returns ``row_id``, ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and ``links``: each
    pair of ids that overlap, with the number of ``times``. A text has no tokens if it is null or empty, or if
    the tokens of side B do not join to it again. The result is to be saved before its rows are looked
    up by ``row_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            start = 0
            for texts in portions(batch.column("text")):
                ids = [batch.column(name).slice(start, len(texts)) for name in ("row_id", "doc_id")]
                start += len(texts)
                columns = [*ids, *aligner.align(texts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) if not isinstance(x, pa.Array) else x for x, kind in zip(columns, _SCHEMA.types, strict=True)],
                    schema=_SCHEMA,
                )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    return rows.mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents two ids are linked (``documents``), and whether no other B id has more (``best``)."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    counts = saved(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Saved alignments with a summary of their links by how common these are in all documents.

    Adds ``n_links``, ``n_best`` (links to the B id that the A id is linked with in most documents) and
    ``count_sum`` (for each link, the documents with such a link).
    """
    counts = saved(pair_counts(aligned), "scored-pairs")
    portions = counts.count() // MOST_PAIRS_AT_ONCE + 1
    links = aligned.select("row_id", F.inline("links"))

    def summed(portion: int) -> DataFrame:
        """Sums over the links whose counts are in one portion; these are few enough to be sent to all tasks."""
        some = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == portion)
        return links.join(F.broadcast(some), ["a", "b"]).groupBy("row_id").agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )

    sums = ["n_links", "n_best", "count_sum"]
    scored = reduce(DataFrame.unionByName, map(summed, range(portions))).groupBy("row_id").agg(*(F.sum(x).alias(x) for x in sums))
    return aligned.join(scored, "row_id", "left").withColumns({x: F.coalesce(x, F.lit(0)).cast("long") for x in sums})
