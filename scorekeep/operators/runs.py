"""Order-dependent per-player measures that stay parallel when one player is hot.

A player's rows are split into (player, calendar day) pieces.  Each piece is small (a
player plays a bounded number of series a day), and the pieces of one player are few
(one per day played), so neither level puts an unbounded group into one task.

* Win runs are a monoid: a piece is summarised as (rows, all wins, leading wins,
  trailing wins, longest run); pieces fold left to right into the player's summary.
* Rolling shares over the last N rows use running counts: the running number of rows
  and wins of each row is the total of earlier days plus the count inside its own day,
  and the row N places back is found by an equi-join on (player, row index), which
  spreads a hot player's rows over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EMPTY_RUN = "named_struct('n', 0L, 'all_win', true, 'lead', 0L, 'trail', 0L, 'best', 0L)"


def _combine(acc: Column, x: Column) -> Column:
    return F.struct(
        (acc["n"] + x["n"]).alias("n"),
        (acc["all_win"] & x["all_win"]).alias("all_win"),
        F.when(acc["all_win"], acc["n"] + x["lead"]).otherwise(acc["lead"]).alias("lead"),
        F.when(x["all_win"], acc["trail"] + x["n"]).otherwise(x["trail"]).alias("trail"),
        F.greatest(acc["best"], x["best"], acc["trail"] + x["lead"]).alias("best"),
    )


def _fold(pieces: Column) -> Column:
    """Fold an array of ``struct(order..., run)`` sorted by order into one run summary."""
    return F.aggregate(
        F.array_sort(pieces), F.expr(_EMPTY_RUN), lambda acc, p: _combine(acc, p["run"])
    )


def win_runs(rows: DataFrame, key: str, order: list[str], win: str, day: str) -> DataFrame:
    """Per ``key``: ``longest`` run of consecutive wins, ``current`` run since the last
    non-win (all rows when there is none) and ``matches``; rows are ordered by ``order``.
    """
    w = F.col(win).cast("boolean")
    one = F.struct(
        F.lit(1).cast("long").alias("n"),
        w.alias("all_win"),
        w.cast("long").alias("lead"),
        w.cast("long").alias("trail"),
        w.cast("long").alias("best"),
    )
    per_day = rows.groupBy(key, day).agg(
        _fold(F.collect_list(F.struct(*[F.col(c) for c in order], one.alias("run")))).alias("run")
    )
    per_key = per_day.groupBy(key).agg(
        _fold(F.collect_list(F.struct(F.col(day), F.col("run")))).alias("run")
    )
    return per_key.select(
        key,
        F.col("run.best").alias("longest"),
        F.col("run.trail").alias("current"),
        F.col("run.n").alias("matches"),
    )


def running_counts(rows: DataFrame, key: str, order: list[str], flag: str, day: str) -> DataFrame:
    """Adds ``running_n`` (1-based index of the row within its key, by ``order``) and
    ``running_flag`` (rows with ``flag`` up to and including this one)."""
    f = F.col(flag).cast("long")
    days = rows.groupBy(key, day).agg(F.count(F.lit(1)).alias("_cnt"), F.sum(f).alias("_flags"))
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        key,
        day,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_prior_n"),
        F.coalesce(F.sum("_flags").over(earlier), F.lit(0)).alias("_prior_f"),
    )
    within = Window.partitionBy(key, day).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.join(days, [key, day])
        .withColumn("running_n", (F.col("_prior_n") + F.count(F.lit(1)).over(within)).cast("long"))
        .withColumn("running_flag", (F.col("_prior_f") + F.sum(f).over(within)).cast("long"))
        .drop("_prior_n", "_prior_f")
    )


def rolling_share(
    rows: DataFrame, key: str, order: list[str], flag: str, day: str, size: int
) -> DataFrame:
    """Adds ``n`` (rows in the window of the last ``size`` rows of the key, this one
    included) and ``share`` (fraction of them with ``flag``)."""
    indexed = running_counts(rows, key, order, flag, day)
    back = indexed.select(
        F.col(key).alias("_bk"),
        (F.col("running_n") + F.lit(size)).alias("_bidx"),
        F.col("running_flag").alias("_bflag"),
    )
    joined = indexed.join(
        back, (F.col(key) == F.col("_bk")) & (F.col("running_n") == F.col("_bidx")), "left"
    )
    n = F.least(F.col("running_n"), F.lit(size)).cast("long")
    hits = F.col("running_flag") - F.coalesce(F.col("_bflag"), F.lit(0))
    return joined.withColumn("n", n).withColumn("share", (hits / n).cast("double")).drop(
        "_bk", "_bidx", "_bflag", "running_n", "running_flag"
    )
