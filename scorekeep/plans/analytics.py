"""Event and player reports built on the valued match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.operators.runs import rolling_share, win_runs
from scorekeep.plans.matches import mirror_sides

# Nominal entries of the distinct-count sketch: exact up to 2^14 distinct players per
# event and a relative standard error of 1/128 above that.
DISTINCT_SKETCH_LG_K = 14
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def event_round_summary(scored: DataFrame) -> DataFrame:
    """Per event and round: valid matches, games, drawn series and the play-time span."""
    return scored.groupBy("event_id", "round").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum(F.col("sca") + F.col("scb")).cast("long").alias("games"),
        F.count(F.when(F.col("sca") == F.col("scb"), 1)).cast("long").alias("draws"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )


def event_champions(scored: DataFrame) -> DataFrame:
    """Champion and runner-up of the latest Final match of each event (unknown play
    times lowest, ties by the greater match_id); a drawn final names no champion."""
    finals = scored.filter(F.col("round") == "Final")
    recency = F.struct(
        F.col("played_at").isNotNull(),
        F.coalesce(F.col("played_at"), F.lit("0001-01-01 00:00:00").cast("timestamp")),
        F.col("match_id"),
    )
    final = finals.groupBy("event_id").agg(
        F.max_by(
            F.struct("match_id", F.lower("tag_a").alias("a"), F.lower("tag_b").alias("b"), "sca", "scb"),
            recency,
        ).alias("f")
    )
    a_won = F.col("f.sca") > F.col("f.scb")
    b_won = F.col("f.scb") > F.col("f.sca")
    return final.select(
        "event_id",
        F.col("f.match_id").alias("match_id"),
        F.when(a_won, F.col("f.a")).when(b_won, F.col("f.b")).alias("champion"),
        F.when(a_won, F.col("f.b")).when(b_won, F.col("f.a")).alias("runner_up"),
        F.when(b_won, F.format_string("%d-%d", F.col("f.scb"), F.col("f.sca")))
        .otherwise(F.format_string("%d-%d", F.col("f.sca"), F.col("f.scb")))
        .alias("score"),
    )


def event_placements(points_extra: DataFrame) -> DataFrame:
    """Deepest round of each player in each event, its series and wins, and whether the
    advancement bonus was earned."""
    return points_extra.select(
        "event_id",
        "player",
        F.col("deepest_round").alias("round"),
        F.col("deepest_series").alias("series"),
        F.col("deepest_series_won").alias("series_won"),
        "advanced",
    )


def player_career_stats(points_extra: DataFrame) -> DataFrame:
    """Career summary per player, folded from the per-event rows (one per event)."""
    return points_extra.groupBy("player").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum("series").cast("long").alias("series"),
        F.sum("series_winloss").cast("long").alias("series_won"),
        F.sum("won_games").cast("long").alias("games_won"),
        F.sum("lost_games").cast("long").alias("games_lost"),
        F.sum("points").cast("long").alias("points"),
        F.max("round_points").cast("long").alias("best_round_points"),
    )


def event_players_approx(player_matches: DataFrame) -> DataFrame:
    """Approximate distinct players per event from a mergeable Theta sketch: partial
    sketches are built map-side, so only small sketches cross the network."""
    return player_matches.groupBy("event_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("player", DISTINCT_SKETCH_LG_K))
        .cast("long")
        .alias("players")
    )


def event_points_quantiles_approx(points: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of fantasy points per event."""
    q = F.percentile_approx("points", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        points.groupBy("event_id")
        .agg(F.count(F.lit(1)).cast("long").alias("players"), q.alias("q"))
        .select(
            "event_id",
            "players",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
        )
    )


def head_to_head(scored: DataFrame) -> DataFrame:
    """Record of every pair of lower-cased players who met; player_1 < player_2."""
    a, b = F.lower("tag_a"), F.lower("tag_b")
    a_first = a < b
    a_won = (F.col("sca") > F.col("scb")).cast("long")
    pairs = scored.filter(a != b).select(
        F.least(a, b).alias("player_1"),
        F.greatest(a, b).alias("player_2"),
        F.when(a_first, a_won).otherwise(F.lit(1) - a_won).alias("w1"),
        F.when(a_first, F.lit(1) - a_won).otherwise(a_won).alias("w2"),
        F.when(a_first, F.col("sca")).otherwise(F.col("scb")).alias("g1"),
        F.when(a_first, F.col("scb")).otherwise(F.col("sca")).alias("g2"),
    )
    return pairs.groupBy("player_1", "player_2").agg(
        F.count(F.lit(1)).cast("long").alias("meetings"),
        F.sum("w1").cast("long").alias("wins_1"),
        F.sum("w2").cast("long").alias("wins_2"),
        F.sum("g1").cast("long").alias("games_1"),
        F.sum("g2").cast("long").alias("games_2"),
    )


def played_rows(scored: DataFrame) -> DataFrame:
    """Player rows of valid matches with a known play time, with the calendar day.  The
    play time rides along the side mirroring, so no join back to the matches is needed."""
    return (
        mirror_sides(scored.filter(F.col("played_at").isNotNull()), keep=("played_at",))
        .withColumn("day", F.to_date("played_at"))
        .withColumn("win", F.col("won") > F.col("lost"))
    )


PLAY_ORDER = ["played_at", "match_id", "side"]


def player_win_streaks(scored: DataFrame) -> DataFrame:
    return win_runs(played_rows(scored), "player", PLAY_ORDER, "win", "day")


def player_rolling_form(scored: DataFrame, size: int = 10) -> DataFrame:
    return rolling_share(played_rows(scored), "player", PLAY_ORDER, "win", "day", size).select(
        "match_id", "side", "player", "played_at", "n", F.col("share").alias("form")
    )
