"""Tie-aware ranking inside groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.functions.scoring import tie_average_rank
from scorekeep.workspace import saved


def average_tie_rank(df: DataFrame, group: list[str], value: str, out: str = "rank") -> DataFrame:
    """Descending rank of ``value`` within ``group``; tied rows share the truncated average
    of their positions (two tied first are both 1, three are all 2).

    Both windows partition by the group, so they share one exchange.
    """
    by_value = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ties = Window.partitionBy(*group, value)
    higher = F.rank().over(by_value) - F.lit(1)
    tied = F.count(F.lit(1)).over(ties)
    return df.withColumn(out, tie_average_rank(higher, tied))


def competition_place(df: DataFrame, group: list[str], value: str, out: str = "place") -> DataFrame:
    """1 + the number of rows of the group with a strictly greater value."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w).cast("long"))


def place_in_order(df: DataFrame, group: list[str], order: list[Column], out: str = "place") -> DataFrame:
    """Adds the 1-based place of each row in its group, as ``row_number`` would.

    No task holds a whole group: the rows are sorted into ranges and saved, and a row's place is its
    place within the range after all rows that the earlier ranges have of its group.
    """
    keys = [F.col(name) for name in group]
    ranges = saved(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    within = Window.partitionBy(*group, "_range").orderBy(*order)
    placed = ranges.join(counts, [*group, "_range"]).withColumn(out, F.row_number().over(within) + F.col("_before"))
    return placed.drop("_range", "_before")
