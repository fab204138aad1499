"""Data-quality audits of the raw match fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.plans.matches import flatten_fetches

DAY_MICROS = 24 * 3600 * 1_000_000


def score_corrections(match_log: DataFrame) -> DataFrame:
    """Matches fetched at two or more distinct times whose earliest and latest fetch
    differ in a score or the stage name (nulls equal only to nulls)."""
    f = flatten_fetches(match_log)
    version = F.struct("sca", "scb", "fullname", "event_id")
    per_match = f.groupBy("match_id").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min_by(version, "fetched_at").alias("first"),
        F.max_by(version, "fetched_at").alias("last"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    changed = (
        ~F.col("first.sca").eqNullSafe(F.col("last.sca"))
        | ~F.col("first.scb").eqNullSafe(F.col("last.scb"))
        | ~F.col("first.fullname").eqNullSafe(F.col("last.fullname"))
    )
    return per_match.filter((F.col("fetches") >= 2) & changed).select(
        "match_id",
        F.col("last.event_id").alias("event_id"),
        F.col("fetches").cast("long"),
        F.col("first.sca").alias("first_sca"),
        F.col("first.scb").alias("first_scb"),
        F.col("last.sca").alias("last_sca"),
        F.col("last.scb").alias("last_scb"),
        "first_fetched_at",
        "last_fetched_at",
    )


def late_fetch_report(match_log: DataFrame) -> DataFrame:
    """Per event: matches with a known play time, how many first arrived more than a day
    after being played, and the worst delay in hours."""
    per_match = match_log.groupBy("match_id").agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max_by(F.struct("event_id", "played_at"), "fetched_at").alias("cur"),
    )
    delay = F.unix_micros("first_fetch") - F.unix_micros(F.col("cur.played_at"))
    return (
        per_match.filter(F.col("cur.played_at").isNotNull())
        .select(F.col("cur.event_id").alias("event_id"), delay.alias("delay"))
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("matches"),
            F.count(F.when(F.col("delay") > DAY_MICROS, 1)).cast("long").alias("late"),
            (F.max("delay") / F.lit(3600 * 1_000_000)).cast("double").alias("max_delay_hours"),
        )
    )


def tag_variants(match_log: DataFrame) -> DataFrame:
    """Lower-cased tags written with several ids or several spellings, over both sides of
    every fetch."""
    sides = match_log.select(
        F.inline(
            F.array(
                F.struct(F.col("pla.id").alias("id"), F.col("pla.tag").alias("tag")),
                F.struct(F.col("plb.id").alias("id"), F.col("plb.tag").alias("tag")),
            )
        )
    ).filter(F.col("tag").isNotNull())
    # Pre-aggregate to distinct (player, id, tag) so the distinct counts see few rows.
    combos = sides.groupBy(F.lower("tag").alias("player"), "id", "tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        combos.groupBy("player")
        .agg(
            F.count_distinct("id").cast("long").alias("ids"),
            F.count_distinct("tag").cast("long").alias("spellings"),
            F.sum("n").cast("long").alias("rows"),
        )
        .filter((F.col("ids") > 1) | (F.col("spellings") > 1))
    )
