"""Groups near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find.

1. Every document becomes a set of word shingles with a SuperMinHash signature; documents of equal
   sets are one node from here on.
2. The signature is cut into bands. Nodes that agree in a band share a bucket. Each node is
   compared with the first node of each of its buckets only, on the full sets, so a bucket of any
   size costs one comparison a member. Links found so join nodes into components.
3. In buckets that still hold several components, members of different components are compared
   with each other where they share one of their rarest shingles, as all similar sets must:
   signatures first, full sets where those come near. Pages of one template, which share all but
   their own words, so cost nothing beyond a look at those words. Large buckets are dealt out in
   pairs of blocks. This finds the links that do not lead to a bucket's first node.

Two sets of similarity 0.8 share no band with a probability of about three in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from scorekeep.llm.components import connected_components
from scorekeep.llm.superminhash import WordHashes, shingle_hashes, signature
from scorekeep.llm.tables import numbered, per_text, saved, stored, texts_of, without_rows

BANDS, BAND_SLOTS = 32, 5
PERCENT = 80
BLOCK_SHINGLES = 2_000_000
# An estimate from 160 slots lies over 4.5 standard deviations below 0.8 here.
LEAST_ESTIMATE = 0.65
_HASHES = ArrayType(LongType())
_SKETCH = StructType().add("n_shingles", "long").add("set_key", "binary").add("bands", _HASHES).add("slots", "binary")


def _sketcher(width: int):
    words = WordHashes()
    salts = np.arange(BANDS, dtype=np.uint64)

    def sketch(text: str) -> tuple:
        shingles = shingle_hashes(text, width, words)
        if not len(shingles):
            return 0, None, None, None
        slots = signature(shingles, BANDS * BAND_SLOTS)
        bands = np.column_stack([salts, slots.reshape(BANDS, BAND_SLOTS)])
        keys = [xxhash.xxh3_64_intdigest(band.tobytes()) - (1 << 63) for band in bands]
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys, slots.astype(np.uint8).tobytes()

    return sketch


def _shingler(width: int):
    words = WordHashes()
    return lambda text: shingle_hashes(text, width, words).view(np.int64)


def near_duplicate_groups(docs: DataFrame, width: int, percent: int = PERCENT) -> DataFrame:
    """One row per document row, with the group of near-duplicates it belongs to.

    Texts are compared by their sets of ``width``-word shingles (ASCII letters lower-cased, words
    parted by ASCII white space; a shorter text is one shingle). Two are linked when their
    intersection has at least ``percent`` per cent of their union. Returns ``row_id``, ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links; null if the group has
    none) and ``keep_row_id``, the row of that document. Null, empty and blank texts have no
    shingles and are groups of their own.
    """
    return _groups(saved(numbered(docs), "texts"), width, percent)


def _groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups of saved texts, which are read again by ``row_id``."""
    sketch = per_text(lambda: _sketcher(width), _SKETCH)("text")
    sketches = saved(texts.select("row_id", "doc_id", sketch.alias("s")).select("row_id", "doc_id", "s.*"), "sketches")
    filled = sketches.where("n_shingles > 0")
    sets = saved(filled.groupBy("set_key").agg(F.min("row_id").alias("node")), "sets")
    nodes = sketches.join(sets.select("node"), F.col("row_id") == F.col("node"))
    buckets = saved(nodes.select("node", "n_shingles", F.explode("bands").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    shared = saved(shared, "shared-buckets")
    members = saved(buckets.join(shared, "bucket"), "members")

    near = members.where("node != hub").select("node", "hub").distinct()
    involved = members.select("node").distinct()
    shingles = per_text(lambda: _shingler(width), _HASHES)("text")
    full = saved(
        texts.join(involved, F.col("row_id") == F.col("node")).select("node", shingles.alias("shingles")), "shingles"
    )
    hubs = full.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    sizes = F.size("shingles") + F.size("hub_shingles")
    # Intersection of i and sizes summing to s: 100 i >= p (s - i).
    linked = near.join(full, "node").join(hubs, "hub").where(
        F.greatest(F.size("shingles"), F.size("hub_shingles")) * percent
        <= F.least(F.size("shingles"), F.size("hub_shingles")) * 100
    ).where(F.size(F.array_intersect("shingles", "hub_shingles")) * (100 + percent) >= sizes * percent)
    stars = connected_components(linked.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    rest = _links_between_components(members, stars, full, nodes.select("node", "slots"), percent)
    joined = connected_components(
        rest.unionByName(stars.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )
    labelled = sets.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    rows = sketches.select("row_id", "doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left")
    rows = saved(rows.select("row_id", "doc_id", "n_shingles", F.coalesce("component", "row_id").alias("component")), "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    groups = rows.groupBy("component").agg(first.alias("first"))
    return rows.join(groups, "component").select(
        "row_id",
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.row_id").alias("keep_row_id"),
    )


def _links_between_components(
    members: DataFrame, stars: DataFrame, full: DataFrame, slots: DataFrame, percent: int
) -> DataFrame:
    """Links (a, b) between nodes of one bucket that belong to different components so far."""
    labelled = members.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("total"))
        .where("low != high")
        .select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = labelled.join(open_buckets, "bucket").select(
        "bucket", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    pairs = dealt.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("pair"), "node", "component"
    )
    compared = pairs.join(full, "node").join(slots, "node").repartition("pair").sortWithinPartitions("pair", "component")
    return compared.mapInArrow(lambda batches: _compare(batches, percent), "a long, b long").distinct()


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components in each pair of blocks; rows come sorted by pair."""
    pair, held = None, []
    links: list[tuple[int, int]] = []
    for batch in batches:
        shingles, columns = batch.column("shingles"), (batch.column(n).to_pylist() for n in ("pair", "node", "component", "slots"))
        for i, (own, *member) in enumerate(zip(*columns, strict=True)):
            if own != pair:
                links += _crossing(held, percent)
                pair, held = own, []
            held.append((*member, shingles[i].values.to_numpy()))
    links += _crossing(held, percent)
    yield pa.RecordBatch.from_pydict(
        {"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())])
    )


def _sharing_rare_shingles(sets: tuple[np.ndarray, ...], labels: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with the earlier ones of other labels that may reach the similarity; sets come by size.

    Sets of n shingles or more that are similar have at least c in common, so in any order of all
    shingles, the first n - c + 1 of one hold one of the other's first. Here shingles of a single
    label come first, which no pair of labels can share, and then the rarest.
    """
    sizes = np.array([len(x) for x in sets])
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.unique(labels, return_inverse=True)[1], sizes)
    low, high = np.full(len(counts), len(sets)), np.full(len(counts), -1)
    np.minimum.at(low, shingle, owner)
    np.maximum.at(high, shingle, owner)
    order = np.lexsort([counts, low != high])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    shared_from = np.count_nonzero(low == high)
    holders: dict[int, list[int]] = {}
    for i, own in enumerate(np.split(rank[shingle], np.cumsum(sizes)[:-1])):
        n, own = len(own), np.sort(own)
        common_with_larger, common_with_smaller = -(-2 * percent * n // (100 + percent)), -(-percent * n // 100)
        rare = own[: n - common_with_smaller + 1]
        found = [holders[r] for r in rare[rare >= shared_from].tolist() if r in holders]
        if found:
            yield i, np.unique(np.concatenate(found))
        rare = own[: n - common_with_larger + 1]
        for r in rare[rare >= shared_from].tolist():
            holders.setdefault(r, []).append(i)


def _crossing(held: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the components of some nodes, each component pair joined once."""
    if len(held) < 2:
        return
    nodes, labels, slots, sets = zip(*sorted(held, key=lambda member: len(member[3])), strict=True)
    labels, sizes = np.array(labels), np.array([len(x) for x in sets])
    slots = np.frombuffer(b"".join(slots), np.uint8).reshape(len(held), -1)
    for i, earlier in _sharing_rare_shingles(sets, labels, percent):
        apart = earlier[(labels[earlier] != labels[i]) & (100 * sizes[earlier] >= percent * sizes[i])]
        for j in apart[(slots[apart] == slots[i]).mean(axis=1) >= LEAST_ESTIMATE]:
            if labels[j] != labels[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * (100 + percent) >= percent * (sizes[i] + sizes[j]):
                    labels[labels == labels[i]] = labels[j]
                    yield nodes[i], nodes[j]


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = PERCENT) -> DataFrame:
    """The documents with all their columns, one row of each group of near-duplicates."""
    rows = stored(docs)
    groups = _groups(texts_of(rows), width, percent)
    return without_rows(rows, groups.where("row_id != keep_row_id"))
