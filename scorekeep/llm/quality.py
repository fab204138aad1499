"""Ranks documents by quality with a Bradley-Terry model learned from preference pairs.

Of two labelled documents the good one is preferred. The probability of that is modelled as the
logistic function of the difference of their scores, and a score is a weighted sum of measures of
the text, so the weights are fitted by logistic loss on differences of measures. Every labelled
document is in some pairs. The threshold is the quantile of the scores of all labelled documents
that matches the share of bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scorekeep.llm.labelled import training_rows
from scorekeep.llm.tables import numbered, per_text, saved
from scorekeep.operators.ranking import place_in_order

PARTNERS = 8
ROUNDS = 100
THRESHOLD = 0.7
MEASURES = 10
_SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]_~^=\\", np.uint8)


def measures(text: str) -> list[float]:
    """Numbers that describe how a text is written, whatever its language."""
    data = text.encode()
    words = data.split()
    count = len(words)
    if not count:
        return [0.0] * MEASURES
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = letters[65:91].sum(), letters[97:123].sum()
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = max(count - 2, 1)
    return [
        min(count, 50) / 50,
        upper / max(upper + lower, 1),
        min(1.0, letters[_SYMBOLS].sum() / count),
        min(1.0, letters[33] / count),
        min(1.0, letters[48:58].sum() / count),
        min(1.0, (letters[44] + letters[46]) / count),
        1 - len(set(zip(words, words[1:], words[2:], strict=False))) / triples if count > 2 else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        1 - len(set(lines)) / len(lines),
        min(1.0, len(data) / count / 50),
    ]


def _weighted(values: Column, weights: tuple[float, ...]) -> Column:
    return sum((values[i] * weight for i, weight in enumerate(weights)), F.lit(0.0))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures and the score of a document that is just good enough."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, values: Column) -> Column:
        """Score from 0 to 1; documents at the threshold have ``THRESHOLD``."""
        return 1 / (1 + F.exp(-(_weighted(values, self.weights) - self.threshold) - float(np.log(THRESHOLD / (1 - THRESHOLD)))))


def preference_pairs(placed: DataFrame, good: int, bad: int) -> DataFrame:
    """``good`` and ``bad`` measures of pairs in which every document occurs.

    The documents have a ``place`` among those with their ``label``. Each one of the larger class
    meets ``PARTNERS`` of the other, in turn. ``turn`` numbers its partners.
    """
    larger, smaller, other = ("good", "bad", bad) if good >= bad else ("bad", "good", good)
    of_class = {"good": placed.where("label = 1"), "bad": placed.where("label = 0")}
    turns = of_class[larger].select(
        F.col("measures").alias(larger), "place", F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1))).alias("turn")
    )
    turns = turns.withColumn("partner", (F.col("place") - 1 + F.col("turn")) % other + 1).drop("place")
    partners = of_class[smaller].select(F.col("measures").alias(smaller), F.col("place").alias("partner"))
    return turns.join(partners, "partner").select("good", "bad", "turn")


def fit(known: DataFrame) -> QualityModel:
    """Fit the model to the ``measures`` and ``label`` of documents with a ``doc_id``.

    Without both good and bad documents every text is just good enough.
    """
    # Sorting reads its input twice, so the measures are saved first.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    placed = saved(place_in_order(saved(known, "labelled"), ["label"], order), "placed")
    spread = [F.stddev_pop(F.col("measures")[i]).alias(f"m{i}") for i in range(MEASURES)]
    found = placed.agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"), *spread).first()
    good, bad = found["good"], found["bad"]
    if not good or not bad:
        return QualityModel((0.0,), 0.0)
    scale = [found[f"m{i}"] + 1e-3 for i in range(MEASURES)]
    # Half of the pairs are turned around: the loss is the same, and both outcomes occur.
    sign = 1 - 2 * (F.col("turn") % 2)
    difference = F.array(*((F.col("good")[i] - F.col("bad")[i]) * sign / scale[i] for i in range(MEASURES)))
    pairs = preference_pairs(placed, good, bad).select(
        array_to_vector(difference).alias("features"), (1 - F.col("turn") % 2).cast("double").alias("label")
    )
    regression = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-3, maxIter=ROUNDS)
    fitted = regression.fit(saved(pairs, "pairs")).coefficients.toArray()
    weights = tuple(float(weight / size) for weight, size in zip(fitted, scale, strict=True))
    scores = placed.select(F.lit(0).alias("all"), _weighted(F.col("measures"), weights).alias("score"))
    # Between the two scores around the quantile, so neither lies on the threshold.
    around = place_in_order(scores, ["all"], [F.col("score")]).where(F.col("place").between(bad, bad + 1))
    return QualityModel(weights, around.agg(F.mean("score")).first()[0])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every document row.

    Trained on the column ``quality`` of all labelled documents outside the held-out fold; only the texts are looked at. Null texts are empty ones; they have a score like
    any other.
    """
    measured = saved(numbered(docs).select("doc_id", _measured("text").alias("measures")), "measures")
    model = fit(training_rows(measured, labels, "quality", folds, held_out))
    return measured.select("doc_id", model.score(F.col("measures")).alias("score"))


def _measured(text: str | Column) -> Column:
    return per_text(lambda: measures, ArrayType(DoubleType()))(text)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with all their columns whose score reaches the threshold."""
    measured = numbered(docs).select("doc_id", _measured("text").alias("measures"))
    model = fit(training_rows(measured, labels, "quality", folds=4, held_out=2))
    rows = docs.select(F.struct("*").alias("row"), _measured(F.col("text").cast("string")).alias("measures"))
    return rows.where(model.score(F.col("measures")) >= THRESHOLD).select("row.*")
