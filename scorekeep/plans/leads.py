"""Who led each league from day to day, as results and corrections came in.

A fetch changes a match from its own day until the next fetch of that match. So each day's last fetch
of a match counts once from its day on, and is taken back on the day of the next. Running sums of these
changes give every player's record in an event, and so by how much their points change on which days.
No day's standings are computed anew.

Leagues of a season are dealt to blocks.  Each block gets the changes of a player once, however many of its
leagues have that player, and adds them up to its teams' points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.plans.fantasy import deepest_round_points, season_event_pairs
from scorekeep.plans.matches import classified_matches, flatten_fetches, mirror_sides, scored_matches
from scorekeep.rules import DEFAULT_RULES, Rules

BLOCK_LEAGUES = 1_000
LEADS = "league_id long, since int, days long, leaders array<string>"


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _running(by: list[str]) -> Window:
    return Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_versions(match_log: DataFrame) -> DataFrame:
    """The last fetch of each match on each UTC day with one: ``day``, and ``until``, the day of its next."""
    fetches = flatten_fetches(match_log).withColumn("day", _utc_day("fetched_at"))
    following = F.lead("day").over(Window.partitionBy("match_id").orderBy("fetched_at"))
    return fetches.withColumn("until", following).where("until is null or until != day")


def point_changes(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """By how much a player's points in an event changed on a day, for the days when they did."""
    sides = mirror_sides(scored_matches(classified_matches(versions, rules)), keep=("day", "until"))
    turns = F.array(
        F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    )
    turned = sides.withColumn("turns", turns).drop("day", "until").select("*", F.inline("turns")).where("day is not null")
    # One exchange serves the daily sums and the running ones.
    turned = turned.select("event_id", "player", "day", "sign", "won", "lost", "winloss", "round_points")
    turned = turned.repartition("event_id", "player")
    counts = {"games": F.col("won") - F.col("lost")}
    for value in rules.round_point_levels:
        here = F.col("round_points") == value
        counts |= {f"_n{value}": here.cast("int"), f"_w{value}": F.when(here, F.col("winloss")).otherwise(0)}
    daily = turned.groupBy("event_id", "player", "day").agg(*[F.sum(F.col("sign") * x).alias(n) for n, x in counts.items()])
    player = ["event_id", "player"]
    record = daily.select(*player, "day", *[F.sum(name).over(_running(player)).alias(name) for name in counts])
    # A correction can take a player's only match away again, which leaves no points.
    reached = F.greatest(F.lit(None), *[F.when(F.col(f"_n{value}") > 0, value) for value in rules.round_point_levels])
    points = record.withColumn("deepest", reached).withColumn(
        "points", F.coalesce(deepest_round_points(rules) + F.col("games"), F.lit(0))
    )
    before = F.lag("points", 1, 0).over(Window.partitionBy(*player).orderBy("day"))
    return points.select(*player, "day", (F.col("points") - before).alias("change")).where("change != 0")


def season_days(match_log: DataFrame, season_events: DataFrame) -> DataFrame:
    """First and last day on which any match was fetched that some fetch places in an event of the season."""
    spans = match_log.groupBy("match_id").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.collect_set("event_id").alias("events")
    )
    events = spans.select(F.explode("events").alias("event_id"), "first", "last")
    events = events.groupBy("event_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    seasons = events.join(season_event_pairs(season_events), "event_id").groupBy("season_id")
    return seasons.agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "season_id", _utc_day("first").alias("first_day"), _utc_day("last").alias("last_day")
    )


def in_blocks(slots: DataFrame) -> DataFrame:
    """Roster slots with the ``block`` of their league, one of as many as the leagues of its season need."""
    blocks = slots.groupBy("season_id").agg(F.ceil(F.count_distinct("league_id") / BLOCK_LEAGUES).alias("blocks"))
    block = F.pmod(F.xxhash64("league_id"), F.col("blocks")).alias("block")
    return slots.join(blocks, "season_id").select("season_id", block, "league_id", "team", "player")


def changes_by_block(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per block and player on its rosters: the days when the player's points in the season changed, and by how much."""
    at = F.collect_list(F.struct(F.unix_date("day").alias("day"), F.col("change").cast("int").alias("change")))
    players = changes.groupBy("season_id", "player").agg(at.alias("at"))
    rostered = slots.select("season_id", "block", "player").distinct()
    return rostered.join(players, ["season_id", "player"]).select(
        "season_id", "block", "player", F.col("at.day").alias("days"), F.col("at.change").alias("changes")
    )


def _leads_of_block(slots: pd.DataFrame, players: pd.DataFrame) -> pd.DataFrame:
    """The stretches of all leagues of a block; days are numbers."""
    known = dict(zip(players["player"], zip(players["days"], players["changes"], strict=True), strict=True))
    stretches = []
    for league, roster in slots.groupby("league_id"):
        names, teams = np.unique(roster["team"].to_numpy(object), return_inverse=True)
        scoring = [(team, *known[player]) for team, player in zip(teams, roster["player"], strict=True) if player in known]
        # Every team has its points on the first day and on each day when any team's points change.
        first, last = roster["first_day"].iloc[0], roster["last_day"].iloc[0]
        days, at = np.unique(np.concatenate([[first], *(days for _, days, _ in scoring)]), return_inverse=True)
        points = np.zeros((len(names), len(days)), np.int64)
        if scoring:
            team = np.repeat([team for team, _, _ in scoring], [len(days) for _, days, _ in scoring])
            np.add.at(points, (team, at[1:]), np.concatenate([changes for *_, changes in scoring]))
        points = points.cumsum(axis=1)
        leading = points == points.max(axis=0)
        starts = np.flatnonzero(np.r_[True, (leading[:, 1:] != leading[:, :-1]).any(axis=0)])
        ends = np.append(days[starts[1:]], last + 1)
        stretches += [(league, days[i], end - days[i], list(names[leading[:, i]])) for i, end in zip(starts, ends, strict=True)]
    return pd.DataFrame(stretches, columns=["league_id", "since", "days", "leaders"])


def league_leads(
    match_log: DataFrame, slots: DataFrame, season_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """One row per league and unbroken stretch of days with the same leaders.

    The teams with the most points lead, all of them if tied. ``since`` is the first day, ``days`` the
    number of days. A league without any match of its season has no rows."""
    changes = point_changes(daily_versions(match_log), rules).join(season_event_pairs(season_events), "event_id")
    spans = season_days(match_log, season_events).select(
        "season_id", F.unix_date("first_day").alias("first_day"), F.unix_date("last_day").alias("last_day")
    )
    dealt = in_blocks(slots)
    block = ["season_id", "block"]
    # Only seasons with a span have changes, so no block has players without leagues.
    players = changes_by_block(dealt, changes).toDF(*block, "player", "days", "changes").groupBy(*block)
    stretches = dealt.join(spans, "season_id").groupBy(*block).cogroup(players).applyInPandas(_leads_of_block, LEADS)
    return stretches.withColumn("since", F.date_from_unix_date("since"))
