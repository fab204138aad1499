"""Finds secrets: fixed patterns, and random strings told from identifiers by Markov models.

Assigned passwords and tokens, access key ids and long hexadecimal numbers follow patterns and are
always reported. Any other long string is scored by two models of which character follows which:
one of random strings, trained on the secrets that the patterns find, and one of ordinary words and
identifiers. The string is reported as ``random`` if its log-likelihood ratio is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from scorekeep.llm.spans import SPANS, overlap_with
from scorekeep.llm.tables import numbered, per_text, saved

KINDS = ("assign", "access", "hex")
LEAST_RATIO = 12.0
PRIOR_RANDOM, PRIOR_ORDINARY = 1_000.0, 5.0
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
_STRING = re.compile("[A-Za-z0-9+/_=-]{20,}")
_ORDINARY = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{4,}+(?![0-9+/=])")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Assigned secrets, access key ids and hexadecimal numbers, by position and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary ones."""

    ratios: np.ndarray

    @classmethod
    def fit(cls, random: np.ndarray, ordinary: np.ndarray) -> MarkovModels:
        """Train on how often each character follows each other one in strings of both kinds.

        Where a pair was hardly seen, random strings take all characters for equally likely, and
        ordinary ones take each for as likely as it is on the whole.
        """
        models = []
        for counts, evenly in ((random, True), (ordinary, False)):
            overall = np.ones(len(ALPHABET)) if evenly else counts.sum(axis=0) + 1
            counts = counts + (PRIOR_RANDOM if evenly else PRIOR_ORDINARY) * overall / overall.sum()
            models.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
        return cls(models[0] - models[1])

    def ratio(self, string: str) -> float:
        codes = _codes(string)
        return float(self.ratios[codes[:-1], codes[1:]].sum())


def _codes(string: str) -> np.ndarray:
    """Positions in the alphabet, which ``_GAP`` follows; other characters are left out."""
    codes = _CODE_OF[np.frombuffer(string.encode("ascii", "ignore"), np.uint8)]
    return codes[codes >= 0]


_GAP = "\n"
_CODE_OF = np.array([(ALPHABET + _GAP).find(chr(i)) for i in range(256)])


def _ordinary_words(text: str) -> set[str]:
    return set(_ORDINARY.findall(text))


def _secret_value(found: str) -> list[str]:
    """What is assigned, without the name and the quotes before it."""
    assigned = _ASSIGN.match(found)
    return [assigned[1] if assigned else found]


def count_pairs(texts: DataFrame, strings: Callable[[str], Iterable[str]]) -> np.ndarray:
    """How often each character follows each other one in the strings of every ``text``.

    All texts count, whole. The driver gets one number for each pair of the alphabet.
    """
    side = len(ALPHABET) + 1  # one more for the gap between two strings

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(side * side, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                codes = _codes(_GAP.join(strings(text or "")))
                np.add.at(counts, codes[:-1] * side + codes[1:], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], names=["pair", "n"])

    counts = np.zeros(side * side)
    for pair, n in texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts.reshape(side, side)[:-1, :-1]


def _finder() -> Callable[[str], tuple]:
    def find(text: str) -> tuple:
        base = pattern_spans(text)
        known = overlap_with(base)
        strings = [m for m in _STRING.finditer(text) if not known(*m.span())]
        return base, [text[start:end] for _, start, end in base], [(m[0], *m.span()) for m in strings]

    return find


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans (by pattern) and ``random`` spans of every document row.

    Spans have ``kind``, ``start`` and ``end`` in code points and are ordered by start; ``random``
    ones never overlap ``base``. Null and empty texts have no spans. The models are trained on what
    the patterns find in all documents and on the different ordinary words of each.
    """
    texts = numbered(docs)
    returns = StructType().add("base", SPANS).add("secrets", ArrayType(StringType())).add("strings", SPANS)
    found = saved(texts.select("doc_id", per_text(_finder, returns)("text").alias("f")).select("doc_id", "f.*"), "strings")
    secrets = found.select(F.explode("secrets").alias("text"))
    models = MarkovModels.fit(count_pairs(secrets, _secret_value), count_pairs(texts, _ordinary_words))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            ratios = [[shared.value.ratio(x["kind"]) for x in strings] for strings in lists.to_pylist()]
            yield pa.array(ratios, pa.list_(pa.float64()))

    scored = found.withColumn("ratios", F.arrow_udf(score, ArrayType(DoubleType()))("strings"))
    likely = F.filter(F.arrays_zip("strings", "ratios"), lambda x: x["ratios"] >= LEAST_RATIO)
    spans = F.transform(
        likely, lambda x: F.struct(F.lit("random").alias("kind"), x["strings"]["start"].alias("start"), x["strings"]["end"].alias("end"))
    )
    return scored.select("doc_id", "base", spans.alias("random"))
