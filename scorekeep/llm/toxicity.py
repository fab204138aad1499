"""Finds toxic documents, and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled. A document is toxic if any of its sentences is, so its score is
the noisy-or of its sentences' scores: one minus the product of their complements. Each sentence
is scored by a logistic model of its words, and the weights are learned from the documents' labels
through the noisy-or. A constant term stands for what the words do not explain.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from scorekeep.llm.labelled import training_sample
from scorekeep.llm.tables import numbered, per_text

MAX_LABELLED = 20_000
MAX_WORDS = 2_000
LEAST_DOCUMENTS = 3
LEAST_SHARE = 1 / 200
LEAST_DEVIATIONS = 5.0
STEM_LENGTHS = (6, 8)
ROUNDS = 400
_SENTENCE = re.compile(r"[^.!?\n]+")
# ASCII letters, digits and all bytes of other letters stay; the rest parts words.
_PLAIN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def _words(text: str) -> set[str]:
    """Words of a text, and the beginnings (``begin*``) that inflected and compound words share."""
    words = set(text.lower().encode().translate(_PLAIN).decode().split())
    stems = {f"{word[:length]}*" for length in STEM_LENGTHS for word in words if len(word) > length}
    return words | stems


def _located(text: str, known: dict[str, int]) -> list[tuple[int, int, list[int]]]:
    """Start, end and known words of each sentence that has any."""
    if known.keys().isdisjoint(_words(text)):
        return []
    found = []
    for match in _SENTENCE.finditer(text):
        words = sorted(known[word] for word in known.keys() & _words(match[0]))
        if words:
            found.append((match.start(), match.end(), words))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Words with their weights, the bias of a sentence and the chance of unexplained toxicity."""

    weights: dict[str, float]
    bias: float
    leak: float

    def scorer(self) -> Callable[[str], tuple[float, list[tuple[int, int, float]]]]:
        words = list(self.weights)
        known = {word: i for i, word in enumerate(words)}
        weights = np.array([self.weights[word] for word in words])

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            clean, sentences = 1 - self.leak, []
            for start, end, hits in _located(text, known):
                own = float(1 / (1 + np.exp(-self.bias - weights[hits].sum())))
                clean *= 1 - own
                if own >= 0.5:
                    sentences.append((start, end, own))
            return 1 - clean, sentences

        return score


def fit(documents: list[list[list[int]]], labels: list[int], words: list[str]) -> ToxicityModel:
    """Fit the noisy-or by gradient descent; a document is a list of sentences, each of word numbers."""
    toxic = np.array(labels, float)
    sentences = [(d, hits) for d, found in enumerate(documents) for hits in found]
    owner = np.array([d for d, _ in sentences], np.int64)
    at = np.array([s for s, (_, hits) in enumerate(sentences) for _ in hits], np.int64)
    word = np.array([w for _, hits in sentences for w in hits], np.int64)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.5))
    values = np.r_[np.zeros(len(words)), -1.0, np.log(share / (1 - share)) - 1]
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1 if len(toxic) else 1):
        weights, bias, leak = values[:-2], values[-2], values[-1]
        own = 1 / (1 + np.exp(-bias - np.bincount(at, weights[word], len(sentences))))
        left = 1 / (1 + np.exp(-leak))
        clean = (1 - left) * np.exp(np.bincount(owner, np.log1p(-np.minimum(own, 1 - 1e-9)), len(toxic)))
        # Slope of the loss by a sentence's score: its own chance, times this factor of its document.
        factor = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = own * factor[owner]
        slopes = np.r_[np.bincount(word, slope[at], len(words)), slope.sum(), left * factor.sum()] / len(toxic)
        slopes[:-2] += 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        values -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    learned = {word: float(weight) for word, weight in zip(words, values[:-2], strict=True) if weight > 0}
    return ToxicityModel(learned, float(values[-2]), float(1 / (1 + np.exp(-values[-1]))))


def _telling_words(sample: DataFrame) -> list[str]:
    """Words that occur in more toxic documents than chance explains, most telling first."""
    words = per_text(lambda: lambda text: list(_words(text)), ArrayType(StringType()))
    totals = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not totals["toxic"]:
        return []
    share = totals["toxic"] / totals["n"]
    counted = (
        sample.select("label", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .where(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * totals["toxic"]))
    )
    deviations = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9)
    telling = counted.where(deviations >= LEAST_DEVIATIONS).orderBy(deviations.desc(), "word").limit(MAX_WORDS)
    return [row.word for row in telling.collect()]


def train(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> ToxicityModel:
    """Learn from the column ``toxic`` of at most ``MAX_LABELLED`` documents outside a fold.

    Copies of a text count once, else a much copied one would make its words look telling.
    """
    sample = training_sample(numbered(docs), labels, "toxic", folds, held_out, MAX_LABELLED)
    sample = sample.select("text", "label").dropDuplicates(["text"]).persist()
    words = _telling_words(sample)
    known = {word: i for i, word in enumerate(words)}
    hits = per_text(lambda: lambda text: [hits for _, _, hits in _located(text, known)], ArrayType(ArrayType(IntegerType())))
    rows = sample.select(hits("text").alias("hits"), "label").collect()
    sample.unpersist()
    return fit([row.hits for row in rows], [row.label for row in rows], words)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``doc_id``, toxicity ``score`` (0 to 1) and offending ``sentences`` of every document row.

    ``sentences`` lists those with a score of 0.5 or more (``start``, ``end`` in code points, and
    ``score``). Null and empty texts get the constant term alone. Only texts are looked at.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, folds, held_out))
    sentence = StructType().add("start", "integer").add("end", "integer").add("score", "double")
    returns = StructType().add("score", "double").add("sentences", ArrayType(sentence))
    scored = per_text(lambda: model.value.scorer(), returns)(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), scored.alias("scored")).select("doc_id", "scored.*")
