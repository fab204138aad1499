"""Builds the trie of all conversations' beginnings, by van Emde Boas recursion.

A trie of height h is cut at half its height. The beginnings up to the cut get names; above lies a
trie of half the height, and below each name another one. All tries of a level are cut together, so
a table of conversations of up to h turns takes log2(h) rounds, whatever the number of tries. The
names are digests: the one above a stretch of turns, together with the digest of that stretch, gives
the one below it, and digests of long stretches are made of those of their halves.

Totals of subtrees then rise the same way. When the tries of one height have theirs, those of lower
tries are grafted on: each is added to all nodes above it in the upper trie, and both are one trie of
twice the height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekeep.llm.tables import saved
from scorekeep.operators.ranking import place_in_order

CHUNK_IDS = 50_000
_NODE = ["depth", "name"]
_ENDS = "depth long, name binary, first long, ids string"


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, digest and number of characters of every turn."""
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")}
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        _digest(F.length(text["role"]).cast("string"), F.lit(":"), text["role"], text["text"]).alias("mark"),
        F.length(text["text"]).cast("long").alias("chars"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("mark")]
    return place_in_order(rows, ["conv_id"], order, "depth").select("conv_id", F.col("depth").cast("long"), "mark", "chars")


def _stretches(turns: DataFrame, height: int) -> dict[int, DataFrame]:
    """Digests of the stretches of 1, 2, 4, ... turns, by length: ``conv_id``, number ``at`` and ``mark``.

    Stretches of one length lie side by side from the first turn on; unfinished ones are left out.
    """
    found = {1: turns.select("conv_id", (F.col("depth") - 1).alias("at"), "mark")}
    length = 1
    while 2 * length <= height // 2:
        half = F.col("at") % 2
        halves = found[length].groupBy("conv_id", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(half == 0, F.col("mark"))).alias("left"), F.max(F.when(half == 1, F.col("mark"))).alias("right")
        )
        length *= 2
        joint = halves.where("left is not null and right is not null").select("conv_id", "at", _digest("left", "right").alias("mark"))
        found[length] = saved(joint, "stretches")
    return found


def _named(conversations: DataFrame, turns: DataFrame, height: int) -> DataFrame:
    """The name of every beginning of every conversation: ``conv_id``, ``depth`` and ``name``."""
    stretches = _stretches(turns, height)
    names = [conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"))]
    length = height // 2
    while length:
        cut = reduce(DataFrame.unionByName, names).withColumn("at", F.floor(F.col("depth") / length))
        below = cut.join(stretches[length], ["conv_id", "at"])
        named = below.select("conv_id", (F.col("depth") + length).alias("depth"), _digest("name", "mark").alias("name"))
        names.append(saved(named, "names"))
        length //= 2
    return reduce(DataFrame.unionByName, names)


def _grafted(nodes: DataFrame, names: DataFrame, height: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over the subtree of every node."""
    sums, length = ["n_leaves", "saved_tokens"], 1
    totals = nodes.select("conv_id", *_NODE, *sums)
    while length < height:
        trie, within = F.floor(F.col("depth") / (2 * length)), F.col("depth") % (2 * length)
        lower = totals.where(within == length).select("conv_id", trie.alias("trie"), *sums)
        above = names.where(within < length).select("conv_id", trie.alias("trie"), *_NODE)
        added = lower.join(above, ["conv_id", "trie"]).groupBy(*_NODE).agg(*(F.sum(x).alias(f"more_{x}") for x in sums))
        totals = totals.join(added, _NODE, "left").select(
            "conv_id", *_NODE, *((F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in sums)
        )
        totals = saved(totals, "totals")
        length *= 2
    return totals.select(*_NODE, *sums)


def _runs(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[tuple[tuple, list]]:
    """Neighbouring rows of one node, in lists of at most ``most``: (depth, name) and (first, ids) of each row."""
    node, rows = None, []
    for batch in batches:
        for depth, name, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and ((depth, name) != node or len(rows) == most):
                yield node, rows
                rows = []
            node = (depth, name)
            rows.append(row)
    if rows:
        yield node, rows


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the sorted ids of each node as a few long texts."""
    for (depth, name), rows in _runs(batches, CHUNK_IDS):
        ids = ",".join(str(conv_id) for conv_id, in rows)
        yield pa.RecordBatch.from_pydict({"depth": [depth], "name": [name], "first": [rows[0][0]], "ids": [ids]})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of all ids of each node, whose texts come in order and are read one by one."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"depth": [node[0]], "name": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for own, [(_, ids)] in _runs(batches, 1):
        if own == node:
            digest.update(b",")
        else:
            if node:
                yield done()
            node, digest = own, hashlib.sha256()
        digest.update(ids.encode())
    if node:
        yield done()


def _ends(names: DataFrame) -> DataFrame:
    """SHA-256 digest of the ids of the conversations that end at each node.

    Any number of conversations may be equal. Their ids are sorted in ranges and joined to long texts
    there, so that the task of a node reads few rows, one after the other.
    """
    last = names.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("end.*", "conv_id")
    listed = last.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_listed, _ENDS)
    in_order = listed.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
    return in_order.mapInArrow(_hashed, "depth long, name binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (null first; ties by
    content), and compared by role and text, where null is empty. Rows without ``conv_id`` are left out,
    repeated rows are turns like any other, and a table without rows gives no nodes. ``conversations``
    lists the ids to count if some of them may have no turns.

    Returns ``conv_id`` (the smallest one that begins so; with ``depth`` it identifies the node), ``depth``,
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes
    in the subtree), ``saved_tokens`` (characters that need not be repeated in the subtree, when each node
    stores its last text once) and ``ends_sha256`` (of the ids of conversations that end here, ascending and
    joined by commas).
    """
    steps = saved(_turns(turns), "turns")
    listed = steps if conversations is None else conversations
    ids = listed.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    height = 1
    while height <= (steps.agg(F.max("depth")).first()[0] or 0):
        height *= 2
    names = saved(_named(saved(ids, "conversations"), steps, height), "names")

    nodes = saved(names.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
    above = names.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left").join(steps.select("conv_id", "depth", "chars"), ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumns(
        {
            "n_leaves": (F.col("n_children") == 0).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0)),
        }
    )
    nodes = saved(nodes, "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.drop("n_leaves", "saved_tokens").join(_grafted(nodes, names, height), _NODE)
    return (
        tree.join(parents, ["depth", "parent"], "left")
        .join(_ends(names), _NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
