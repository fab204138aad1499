"""Groups documents of equal text through an extendible-hash index on shared files.

Texts are equal when nothing but ASCII white space tells them apart. Each has a 64-bit hash key. A
directory maps the leading bits of a key to a bucket; a bucket that holds too many bytes is split
by one more bit, and the directory doubles when it has no bit left for that. One task owns each
bucket, that is, a range of keys: it reads the bucket's texts in key order, keeps the different
texts of one key in a chain and compares bytes to find each text's place there. The index files
then say for every row which key and place in the chain its text has.

Copies of one text meet before they are moved: every task sends a text once for each portion of
its rows, with the list of the rows that hold it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.tables import numbered, saved, stored, texts_of, without_rows

KEY_BITS = 64
DIRECTORY_BITS = 16
BUCKET_BYTES = 64 << 20
PORTION_BYTES = 32 << 20
_WHITE_SPACE = b" \t\n\v\f\r"
_ROWS = pa.list_(pa.struct([("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_chars", pa.int64())]))
_ROWS_TYPE = "array<struct<row_id: long, doc_id: long, n_chars: long>>"
_ENTRY = f"key long, text binary, text_sha256 string, rows {_ROWS_TYPE}"
_PLACE = f"key long, place int, text_sha256 string, rows {_ROWS_TYPE}"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[bytes, list]]:
    """Rows by normalised text, for portions of the rows of bounded size."""
    found, size = {}, 0
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("row_id", "doc_id", "text"))
        for row_id, doc_id, text in zip(*columns, strict=True):
            plain = (text or "").encode().translate(None, _WHITE_SPACE)
            rows = found.setdefault(plain, [])
            size += 64 if rows else len(plain) + 64
            rows.append((row_id, doc_id, len(text or "")))
            if size > PORTION_BYTES:
                yield found
                found, size = {}, 0
    yield found


def _key(plain: bytes, key_bits: int) -> int:
    """Hash of a text in the leading ``key_bits`` bits of an unsigned 64-bit number."""
    return xxhash.xxh3_64_intdigest(plain) >> (KEY_BITS - key_bits) << (KEY_BITS - key_bits)


def directory(sizes: dict[int, int], bits: int, bucket_bytes: int) -> np.ndarray:
    """Bucket number of each key prefix, after all splits that the sizes call for.

    ``sizes`` has the bytes under each prefix of ``bits`` bits. Buckets are numbered in the order
    of their keys. A single prefix is never split further.
    """
    fine = np.zeros(1 << bits, np.int64)
    fine[list(sizes)] = list(sizes.values())
    depth, buckets = 0, np.zeros(1, np.int64)
    local = np.zeros(1, np.int64)
    while depth < bits:
        held = fine.reshape(1 << depth, -1).sum(axis=1)
        total = np.bincount(buckets, held)[buckets]
        overfull = (total > bucket_bytes) & (local == depth)
        if not overfull.any():
            break
        depth += 1
        buckets, local, overfull = (np.repeat(x, 2) for x in (buckets, local, overfull))
        local += overfull
        starts = np.r_[True, (buckets[1:] != buckets[:-1]) | overfull[1:]]
        buckets = np.cumsum(starts) - 1
    return np.repeat(buckets, 1 << (bits - depth))


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS) -> DataFrame:
    """Write the index of all rows and return it.

    A row stands for one text of one portion of the input: ``key`` and ``place`` identify the text,
    ``rows`` lists the documents that hold it (``row_id``, ``doc_id``, ``n_chars``). Null texts are
    empty ones. Fewer ``key_bits`` than 64 only serve to make keys collide.
    """
    return _index(numbered(docs), bucket_bytes, key_bits)


def _index(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS) -> DataFrame:

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Counter()
        for entries in _entries(batches):
            for plain in entries:
                sizes[_key(plain, key_bits) >> (KEY_BITS - DIRECTORY_BITS)] += len(plain) + 64
        columns = [pa.array(sizes.keys(), pa.int64()), pa.array(sizes.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["prefix", "bytes"])

    measured = texts.mapInArrow(measure, "prefix long, bytes long").groupBy("prefix").agg(F.sum("bytes"))
    sizes = dict(measured.collect())  # at most 2 ** DIRECTORY_BITS prefixes
    buckets = directory(sizes, DIRECTORY_BITS, bucket_bytes)
    pointers = texts.sparkSession.sparkContext.broadcast(buckets)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("key", pa.int64()), ("text", pa.binary()), ("text_sha256", pa.string()), ("rows", _ROWS), ("bucket", pa.int32())]
        )
        for entries in _entries(batches):
            keys = np.array([_key(plain, key_bits) for plain in entries], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(entries, pa.binary()),
                    pa.array([hashlib.sha256(plain).hexdigest() for plain in entries]),
                    pa.array(entries.values(), _ROWS),
                    pa.array(pointers.value[keys >> np.uint64(KEY_BITS - DIRECTORY_BITS)], pa.int32()),
                ],
                schema=schema,
            )

    owned = (
        texts.mapInArrow(route, f"{_ENTRY}, bucket int")
        .repartitionById(int(buckets[-1]) + 1, "bucket")
        .drop("bucket")
        .sortWithinPartitions("key")
    )
    return saved(owned.mapInArrow(_chain, _PLACE), "text-index")


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place of each text among the different texts of its key; entries come in key order."""
    current, chain = None, []
    for batch in batches:
        places = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if key != current:
                current, chain = key, []
            if text not in chain:
                chain.append(text)
            places.append(chain.index(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(places, pa.int32()), batch.column("text_sha256"), batch.column("rows")],
            names=["key", "place", "text_sha256", "rows"],
        )


def duplicate_groups(index: DataFrame) -> DataFrame:
    """One row per document row, with the row of its group that stays.

    Of equal texts the row with the most code points in the original text stays, then the smallest
    ``doc_id`` (null last), then the first row. Columns: ``row_id``, ``doc_id``, ``keep_row_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.
    ``kept`` compares ids: all repeats of the row that stays have it, and ``keep_row_id`` tells
    them apart.
    """
    order = F.transform(
        "rows",
        lambda row: F.struct(
            (-row["n_chars"]).alias("shorter"),
            row["doc_id"].isNull().alias("unnamed"),
            row["doc_id"].alias("keep_id"),
            row["row_id"].alias("keep_row_id"),
        ),
    )
    groups = (
        index.select("key", "place", F.size("rows").alias("n"), F.array_min(order).alias("first"))
        .groupBy("key", "place")
        .agg(F.sum("n").alias("group_size"), F.min("first").alias("first"))
        .select("key", "place", "group_size", "first.keep_id", "first.keep_row_id")
    )
    # Rows are unpacked after the join, so that a text with many copies moves as a few lists.
    placed = index.join(groups, ["key", "place"])
    rows = placed.select("keep_row_id", "keep_id", "group_size", "text_sha256", F.inline("rows"))
    return rows.select(
        "row_id",
        "doc_id",
        "keep_row_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one row for each different text."""
    rows = stored(docs)
    groups = duplicate_groups(_index(texts_of(rows)))
    return without_rows(rows, groups.where("row_id != keep_row_id"))
