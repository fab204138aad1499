"""Byte-level BPE by way of a sentencepiece model made from the vocabulary alone.

The ranks of a byte-level vocabulary say everything about its merges: of all adjacent pairs whose
joint bytes are in the vocabulary, the one of lowest rank merges first. A sentencepiece BPE model
with one piece per vocabulary entry, scored by its negative rank, merges in the same order. As its
pieces are texts, each byte is written as a printable character of its own.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from scorekeep.llm.sentencepiece_files import BPE, NORMAL, UNKNOWN, model_file

# Splits a text into the parts that are encoded one by one: contractions, words, numbers, other
# signs (each with one leading space) and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_CACHED_PARTS = 100_000
MAX_CACHED_LENGTH = 64
CHARACTERS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 400
_FIRST_LETTER = 0x4E00
_BYTE_LETTERS = {i: chr(_FIRST_LETTER + i) for i in range(256)}
_UNKNOWN_PIECE = "?"


def read_ranks(path: str) -> list[bytes]:
    """Entries of a rank file (base64 bytes and rank on each line), in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return [ranks[i] for i in range(len(ranks))]


class Encoder:
    """Token ids of texts; ids of short parts are remembered up to a bounded number."""

    def __init__(self, entries: list[bytes]):
        pieces = [(_letters(entry), -float(rank), NORMAL) for rank, entry in enumerate(entries)]
        pieces.append((_UNKNOWN_PIECE, 0.0, UNKNOWN))
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file(pieces, BPE, spaces_as_marks=False)
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def packed(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        split = [self._split(text) for text in texts]
        if len(self._known) >= MAX_CACHED_PARTS:
            self._known.clear()
        new = list(set(chain.from_iterable(split)) - self._known.keys())
        merged = self._model.encode([_letters(part.encode()) for part in new], num_threads=1)
        self._known.update(
            (part, struct.pack(f"<{len(ids)}i", *ids)) for part, ids in zip(new, merged, strict=True)
        )
        packed = [b"".join(map(self._known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > MAX_CACHED_LENGTH:
                del self._known[part]
        return packed


def _portions(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of a bounded number of characters (or one longer text)."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text or "") > CHARACTERS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text or "")
        size += len(text or "")
    yield portion


def _letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_LETTERS)


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed])
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"))
    )


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """A few hundred rows at a time, so that few of them are Python objects at once."""
    return (column.slice(start, ROWS_AT_ONCE) for start in range(0, max(len(column), 1), ROWS_AT_ONCE))


def _binary(lists: pa.Array, function: Callable[[np.ndarray], bytes]) -> pa.Array:
    """Bytes that a function makes of the ids of each row."""
    return pa.concat_arrays([pa.array(map(function, _rows(some)), pa.binary()) for some in _slices(lists)])


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each row; null rows have none."""
    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (ids[start:end] for start, end in pairwise(ends))


def encode(docs: DataFrame, entries: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column; null and empty texts have none.

    No text is read as a special token. The column ``ids`` is replaced if it exists; all others,
    and repeated rows, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(entries)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = Encoder(shared.value).packed
        for texts in batches:
            for some in _slices(texts):
                yield _lists([ids for part in _portions(some.to_pylist()) for ids in packed(part)])

    return docs.withColumn(
        ids, F.arrow_udf(run, ArrayType(IntegerType()))(F.col(text).cast("string"))
    )


def decoded(ids: str | Column, entries: list[bytes]) -> Column:
    """The bytes that an array column of ids stands for; null and empty arrays give none."""
    shared = SparkSession.active().sparkContext.broadcast(entries)

    def run(lists: pa.Array) -> pa.Array:
        entry = shared.value.__getitem__
        return _binary(lists, lambda row: b"".join(map(entry, row.tolist())))

    return F.arrow_udf(run, BinaryType())(ids)


def packed_ids(ids: str | Column) -> Column:
    """An array column of ids as little-endian unsigned 32-bit integers, for hashing or storing."""

    def run(lists: pa.Array) -> pa.Array:
        return _binary(lists, lambda row: row.astype("<u4").tobytes())

    return F.arrow_udf(run, BinaryType())(ids)
