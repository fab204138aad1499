"""Finds names that match no player, and the players probably meant.

Names and players are compared within a scope: the season of a league or the event of a contest. Two
texts are at most one edit apart only if they become equal when each loses one character or none.
So every text is listed under itself and under all its shortened forms, and an equality join of
these lists finds the few pairs to measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekeep.plans.fantasy import season_event_pairs

SCOPE = ["source", "scope_id"]


def shortened(text: Column) -> Column:
    """The text, and every form of it that lacks one character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def name_repairs(slots: DataFrame, picks: DataFrame, player_matches: DataFrame, season_events: DataFrame,
                 contests: DataFrame) -> DataFrame:
    """Roster and sheet names that equal no player of their season or event.

    ``suggestion`` is the player closest to the name, once that is lower-cased and trimmed, if at
    most one character was inserted, deleted or replaced (``edits``, 0 or 1); the first in binary order
    of several. Both are null when there is none."""
    in_event = player_matches.select(F.col("event_id"), "player").distinct()
    in_season = in_event.join(season_event_pairs(season_events), "event_id").select("season_id", "player").distinct()
    players = in_event.select(F.lit("sheet").alias("source"), F.col("event_id").alias("scope_id"), "player").unionByName(
        in_season.select(F.lit("roster").alias("source"), F.col("season_id").alias("scope_id"), "player")
    )
    rostered = slots.select("league_id", "season_id", "player").distinct()
    picked = picks.select("contest_id", "player").distinct().join(contests.select("contest_id", "event_id"), "contest_id", "left")
    names = rostered.select(
        F.lit("roster").alias("source"), F.col("season_id").alias("scope_id"), F.col("league_id").alias("source_id"), F.col("player").alias("name")
    ).unionByName(
        picked.select(
            F.lit("sheet").alias("source"), F.col("event_id").alias("scope_id"), F.col("contest_id").alias("source_id"), F.col("player").alias("name")
        )
    )
    unknown = names.join(players.withColumnRenamed("player", "name"), [*SCOPE, "name"], "left_anti").withColumn(
        "meant", F.trim(F.lower("name"))
    )
    # The same misspelling is looked up once for all leagues of a season.
    asked = unknown.select(*SCOPE, "meant").distinct().withColumn("form", F.explode(shortened(F.col("meant"))))
    listed = players.withColumn("form", F.explode(shortened(F.col("player"))))
    near = asked.join(listed, [*SCOPE, "form"]).withColumn("edits", F.levenshtein("meant", "player")).where("edits <= 1")
    best = near.groupBy(*SCOPE, "meant").agg(F.min(F.struct("edits", "player")).alias("best"))
    return unknown.join(best, [*SCOPE, "meant"], "left").select(
        "source", "source_id", "name", F.col("best.player").alias("suggestion"), F.col("best.edits").cast("long").alias("edits")
    )
