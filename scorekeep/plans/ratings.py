"""Elo ratings over all matches in play order.

Elo is sequential: every update reads the ratings the two players had just before the
match, so the whole history forms one chain.  The matches are cut into consecutive time
ranges of bounded size; each range is rated by one task that starts from the ratings its
players had after the previous range, and the rating table is saved between
ranges.  Memory per task is bounded by the range size, not by the archive size.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep import workspace

START_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0
DEFAULT_RANGE_ROWS = 2_000_000

# Ship the rating code to the Python workers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATING_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("matches", T.LongType()),
    ]
)


def elo_matches(scored: DataFrame) -> DataFrame:
    """Valid matches with a play time, as (order keys, player a, player b, side A's
    result 1 / 0.5 / 0); a match of a player against the same tag is skipped."""
    a, b = F.lower("tag_a"), F.lower("tag_b")
    result = (
        F.when(F.col("sca") > F.col("scb"), F.lit(1.0))
        .when(F.col("sca") < F.col("scb"), F.lit(0.0))
        .otherwise(F.lit(0.5))
    )
    return scored.filter(F.col("played_at").isNotNull() & (a != b)).select(
        F.unix_micros("played_at").alias("t"), "match_id", a.alias("a"), b.alias("b"), result.alias("sa")
    )


def rate_sequence(matches: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
    """Apply Elo updates to ``matches`` in (t, match_id) order, starting from ``prior``
    ratings; returns the new rating and match count of every player involved."""
    rating = dict(zip(prior["player"], prior["rating"]))
    count = dict(zip(prior["player"], prior["matches"]))
    ordered = matches.sort_values(["t", "match_id"], kind="mergesort")
    for a, b, sa in zip(ordered["a"], ordered["b"], ordered["sa"]):
        ra = rating.get(a, START_RATING)
        rb = rating.get(b, START_RATING)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / SCALE))
        rating[a] = ra + K_FACTOR * (sa - ea)
        rating[b] = rb + K_FACTOR * ((1.0 - sa) - (1.0 - ea))
        count[a] = count.get(a, 0) + 1
        count[b] = count.get(b, 0) + 1
    players = pd.unique(pd.concat([ordered["a"], ordered["b"]], ignore_index=True))
    return pd.DataFrame(
        {
            "player": players,
            "rating": [rating[p] for p in players],
            "matches": [count[p] for p in players],
        }
    )


def _rate_range(matches: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
    if matches.empty:
        return pd.DataFrame({"player": [], "rating": [], "matches": []})
    return rate_sequence(matches, prior)


def player_elo_ratings(
    spark: SparkSession, scored: DataFrame, range_rows: int = DEFAULT_RANGE_ROWS
) -> DataFrame:
    """Rate the ranges one after the other.  The matches are saved with a folder for each range, so that
    a range reads its own matches only, however many ranges there are."""
    matches = workspace.saved(elo_matches(scored), "elo-matches")
    n_ranges = max(1, math.ceil(matches.count() / range_rows))
    if n_ranges > 1:
        cuts = matches.approxQuantile("t", [i / n_ranges for i in range(1, n_ranges)], 0.0001)
        bounds = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))])
        ranged = matches.withColumn("range", F.size(F.filter(bounds, lambda x: x < F.col("t"))))
        matches = workspace.saved(ranged.repartition("range"), "elo-ranges", "range")
    else:
        matches = matches.withColumn("range", F.lit(0))
    ratings = spark.createDataFrame([], RATING_SCHEMA)
    for r in range(n_ranges):
        chunk = matches.filter(F.col("range") == r)
        players = chunk.select(F.explode(F.array("a", "b")).alias("player")).distinct()
        prior = ratings.join(players, "player", "left_semi").withColumn("range", F.lit(r))
        updated = chunk.groupBy("range").cogroup(prior.groupBy("range")).applyInPandas(_rate_range, RATING_SCHEMA)
        updated = workspace.saved(updated, "elo-updates")
        others = ratings.join(updated.select("player"), "player", "left_anti")
        ratings = workspace.saved(others.unionByName(updated), "elo-ratings")
    return ratings
