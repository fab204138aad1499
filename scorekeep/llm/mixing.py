"""Mixes sources to target shares by cube-method balanced sampling.

Each source gets a target number of words. A document is taken a whole number of times: the
integer part of target / source size for sure, and once more with the fractional part as its
inclusion probability. The cube method draws these extra copies so that, for each source, the
number of words and the number of documents taken match their expected values: it holds a few
undecided documents at a time and moves their probabilities along a direction in which neither
total changes, until one of them is decided. Blocks of documents of about the same length run in
parallel; the two or fewer documents a block leaves undecided go on to the next round with those of
other blocks. What remains of a source is a landing problem of two documents or fewer for each power
of two of their length. They are decided from the longest down, each so that the words taken come
nearest to their expected number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.tables import saved, stored

WORD = r"[^\x20\x09-\x0D]+"
LARGEST_REPEAT = 3.0
BLOCK_ROWS = 50_000
WEIGHTS = (1.0, 2.0, 3.0)
_TINY = 1e-9
_UNIT = "part long, key long, row_id long, size long, chance double, extra int"


def word_targets(sizes: list[int], weights: list[float], most: float = LARGEST_REPEAT) -> list[float]:
    """Share out the sum of all sizes by weight, with no target above ``most`` times its size.

    What a source cannot take is shared among the others by weight, until none is above its bound.
    """
    targets, full = [0.0] * len(sizes), set()
    while True:
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [most * s if i in full else rest * weights[i] / weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in full and targets[i] > most * s}
        if not above:
            return targets
        full |= above


def flight(sizes: list[float], chances: list[float], draw: np.random.Generator) -> list[float]:
    """Decide all but two or fewer of the chances, keeping their sum and the sum of sizes."""
    chances = list(chances)
    held: list[int] = []
    for unit, chance in enumerate(chances):
        if _TINY < chance < 1 - _TINY:
            held.append(unit)
        if len(held) == 3:
            a, b, c = held
            move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            up = min(((1 - chances[u]) if m > 0 else chances[u]) / abs(m) for u, m in zip(held, move, strict=True) if m)
            down = min((chances[u] if m > 0 else (1 - chances[u])) / abs(m) for u, m in zip(held, move, strict=True) if m)
            step = up if draw.random() * (up + down) < down else -down
            for u, m in zip(held, move, strict=True):
                chances[u] = min(1.0, max(0.0, chances[u] + step * m))
            held = [u for u in held if _TINY < chances[u] < 1 - _TINY]
    return chances


def landing(sizes: list[float], chances: list[float]) -> list[float]:
    """Decide every chance, longest document first, keeping the sum of sizes near its expectation."""
    decided, over = [0.0] * len(sizes), 0.0
    for unit in sorted(range(len(sizes)), key=lambda u: -sizes[u]):
        size, chance = sizes[unit], chances[unit]
        decided[unit] = float(abs(over + (1 - chance) * size) < abs(over - chance * size))
        over += (decided[unit] - chance) * size
    return decided


def _fly(batches: Iterator[pa.RecordBatch], seed: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Run the flight, or at last the landing, of each part; rows come sorted by part."""
    schema = pa.schema(
        [("part", pa.int64()), ("key", pa.int64()), ("row_id", pa.int64()), ("size", pa.int64()), ("chance", pa.float64()), ("extra", pa.int32())]
    )

    def done(part: int, units: list[tuple]) -> pa.RecordBatch:
        keys, ids, sizes, chances = zip(*units, strict=True)
        chances = landing(sizes, chances) if last else flight(sizes, chances, np.random.default_rng([seed, part]))
        extra = [None if _TINY < x < 1 - _TINY else round(x) for x in chances]
        columns = ([part] * len(ids), keys, ids, sizes, chances, extra)
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, schema.types, strict=True)], schema=schema)

    part, units = None, []
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("part", "key", "row_id", "size", "chance"))
        for own, *unit in zip(*columns, strict=True):
            if units and own != part:
                yield done(part, units)
                units = []
            part = own
            units.append(unit)
    if units:
        yield done(part, units)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often each document row is taken.

    Sources in code point order, null last, weigh ``weights`` in turn and share the words of the
    whole table; no document is taken more than three times. A size is the number of words in a
    text (null: 0). Returns ``row_id``, ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``times``, one row per document row. The same table gives the same mix on any number of cores; only
    rows that share ``doc_id`` and size may change places. The driver holds the sources' names and totals.
    """
    return _mix(docs.withColumn("row_id", F.monotonically_increasing_id()), weights, seed)


def _mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    measured = saved(
        docs.select(
            "row_id",
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    totals = measured.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source))
    wanted = word_targets([row["size"] for row in totals], [weights[i % len(weights)] for i in range(len(totals))]) if totals else []
    plan = docs.sparkSession.createDataFrame(
        [
            (row.source, i, row["size"], target, target / row["size"] if row["size"] else 0.0, row.n // BLOCK_ROWS + 1)
            for i, (row, target) in enumerate(zip(totals, wanted, strict=True))
        ],
        "name string, number long, source_size long, target double, ratio double, blocks long",
    )
    planned = measured.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"sure": F.floor(F.col("ratio") + _TINY), "chance": F.greatest(F.lit(0.0), F.col("ratio") - F.floor(F.col("ratio") + _TINY))}
    )
    length = F.floor(F.log2(F.col("size") + 1)).cast("long")
    units = planned.select(
        _part(F.col("number"), length, F.col("blocks"), F.xxhash64("doc_id")).alias("part"),
        F.xxhash64("doc_id").alias("key"),
        "row_id",
        "size",
        "chance",
    )
    flown = saved(_flown(units, seed), "flight")
    decided, undecided = flown.where("extra is not null"), flown.where("extra is null")
    blocks = max((row.n for row in totals), default=0) // BLOCK_ROWS
    while blocks:
        blocks //= BLOCK_ROWS // 2
        source, length = F.shiftright("part", 40), F.shiftright("part", 32) % 256
        again = undecided.select(
            _part(source, length, F.lit(blocks + 1), F.col("key")).alias("part"), "key", "row_id", "size", "chance"
        )
        flown = saved(_flown(again, seed + 1), "flight")
        decided, undecided = decided.unionByName(flown.where("extra is not null")), flown.where("extra is null")
    left = undecided.select(F.shiftright("part", 40).alias("part"), "key", "row_id", "size", "chance")
    extra = decided.unionByName(_flown(left, seed, last=True)).select("row_id", "extra")
    return planned.join(extra, "row_id").select(
        "row_id", "doc_id", "size", "source_size", "target", (F.col("sure") + F.col("extra")).cast("int").alias("times")
    )


def _part(source: Column, length: Column, blocks: Column, key: Column) -> Column:
    """Number of the block that a document flies in: by source, power of two of its length, and key."""
    return source * (1 << 40) + length * (1 << 32) + F.pmod(key, blocks)


def _flown(units: DataFrame, seed: int, last: bool = False) -> DataFrame:
    ordered = units.repartition("part").sortWithinPartitions("part", "key", "size", "row_id")
    return ordered.mapInArrow(lambda batches: _fly(batches, seed, last), _UNIT)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, each row as often as the mix takes it."""
    rows = stored(docs)
    mixed = _mix(rows.select("row_id", "row.doc_id", "row.source", "row.text"))
    times = mixed.where("times > 0").select(F.col("row_id").alias("taken_id"), "times")
    taken = rows.join(times, F.col("row_id") == F.col("taken_id"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
