"""Series winner model: predict side A's win from both players' prior records.

Features for every valid, decided match with a play time are each side's record before
the match (series played, share won), computed with the running-count operator so a hot
player stays parallel.  A logistic regression is fit on the earlier part of the archive
and scored on the later part, so its accuracy is measured on matches it has not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekeep.operators.runs import running_counts
from scorekeep.plans.analytics import PLAY_ORDER, played_rows
from scorekeep.workspace import checkpoint_dir

TRAIN_SHARE = 0.8


def _share(wins: str, n: str) -> F.Column:
    """Smoothed share of series won: (wins + 1) / (n + 2), 0.5 for a newcomer."""
    return (F.col(wins) + F.lit(1.0)) / (F.col(n) + F.lit(2.0))


def series_features(scored: DataFrame) -> DataFrame:
    """One row per decided match: both players' records before it and whether side A won.

    The two player rows of a match meet in one aggregation by match."""
    counted = running_counts(played_rows(scored), "player", PLAY_ORDER, "win", "day").select(
        "match_id",
        "side",
        "played_at",
        F.col("round_points").alias("round_value"),
        "player",
        "won",
        (F.col("running_n") - 1).alias("n"),
        (F.col("running_flag") - F.col("win").cast("long")).alias("wins"),
    )

    def of_side(side: str) -> F.Column:
        return F.max(F.when(F.col("side") == side, F.struct("player", "won", "n", "wins"))).alias(side)

    matches = counted.groupBy("match_id", "played_at", "round_value").agg(of_side("A"), of_side("B"))
    return matches.filter(F.col("A.won") != F.col("B.won")).select(
        "match_id",
        "played_at",
        F.col("A.player").alias("player_a"),
        F.col("B.player").alias("player_b"),
        "round_value",
        (F.col("A.won") > F.col("B.won")).cast("double").alias("label"),
        _share("A.wins", "A.n").alias("share_a"),
        _share("B.wins", "B.n").alias("share_b"),
        (F.log1p("A.n") - F.log1p("B.n")).alias("experience_diff"),
    )


FEATURES = ["share_a", "share_b", "experience_diff", "round_value"]
PREDICTION = (
    "match_id long, played_at timestamp, player_a string, player_b string, "
    "p_a_wins double, predicted_a_wins boolean, a_won boolean"
)


def series_winner_model(scored: DataFrame) -> DataFrame:
    """Held-out predictions: per later match, the probability that side A wins, the
    predicted winner and the actual one.  Without decided matches the result is empty."""
    checkpoint_dir(scored.sparkSession)
    feats = series_features(scored).withColumn("t", F.unix_micros("played_at")).checkpoint()
    cuts = feats.approxQuantile("t", [TRAIN_SHARE], 0.001)
    if not cuts:
        return scored.sparkSession.createDataFrame([], PREDICTION)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.filter(F.col("t") <= cuts[0]))
    test = assembler.transform(feats.filter(F.col("t") > cuts[0]))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25).fit(train)
    scored_test = model.transform(test)
    p_a = F.get(vector_to_array(F.col("probability")), 1)
    return scored_test.select(
        "match_id",
        "played_at",
        "player_a",
        "player_b",
        p_a.alias("p_a_wins"),
        (F.col("prediction") == 1.0).alias("predicted_a_wins"),
        (F.col("label") == 1.0).alias("a_won"),
    )
