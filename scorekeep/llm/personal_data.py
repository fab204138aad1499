"""Finds personal data: fixed patterns, and a span classifier trained by weak supervision.

Mail and IP addresses, payment cards and phone numbers follow patterns and are always reported.
Other numbers may identify people too, but nobody has labelled them. So three kinds of labelers
vote on each: patterns, a gazetteer of words that announce such numbers or harmless ones, and
the text around. Expectation-maximisation finds out how reliable each labeler is from how they
agree over the whole corpus, and a logistic classifier of a number's own features learns from the
resulting probabilities. What it accepts is reported as ``other``.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from scorekeep.llm.spans import SPANS, overlap_with
from scorekeep.llm.tables import numbered, per_text, saved

KINDS = ("email", "ip", "card", "phone")
LEAST_DIGITS = 7
ROUNDS = 100

# Words that announce an identifying number, and words that announce a harmless one.
PRIVATE_WORDS = frozenset("account call card contact fax iban mobile passport phone ssn tel visa".split())
HARMLESS_WORDS = frozenset("chapter figure isbn issn license line no page section table version volume year".split())

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Takes in a whole run of digits, also one that is too short or ends in a letter, so none is read twice.
_NUMBER = re.compile(r"(?<![\w.+])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9])*+(\w?)")
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found by their ``@`` so that long words cost no retries."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", free if domain else at + 1)
    return found


def passes_luhn(digits: str) -> bool:
    """Check digit test of payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Mail and IP addresses, cards and phone numbers, by kind and then position."""
    found = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (x.lstrip("0") or "0" for x in match[0].split("."))):
            found.append(("ip", *match.span()))
    found += [("card", *match.span()) for match in _CARD.finditer(text) if _is_card(_NOT_DIGIT.sub("", match[0]))]
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, list[int], list[int], bool]]:
    """Numbers of seven digits or more: start, end, votes, features and whether a pattern covers them."""
    found, overlaps = [], overlap_with(known)
    for match in _NUMBER.finditer(text) if _DIGIT.search(text) else ():
        start, end = match.span()
        digits = _NOT_DIGIT.sub("", match[0])
        if match[1] or len(digits) < LEAST_DIGITS:
            continue
        before = {word.lower() for word in _WORD.findall(text[max(0, start - 30) : start])[-2:]}
        announced = bool(before & PRIVATE_WORDS) - bool(before & HARMLESS_WORDS)
        near = text[max(0, start - 4) : start] + text[end : end + 4]
        covered = overlaps(start, end)
        votes = [
            1 if covered else 0,
            announced,
            -1 if _DIGIT.search(near) else 1 if before else 0,
            -1 if len(set(digits)) < 3 or len(digits) > 40 else int(len(digits) < len(match[0])),
        ]
        features = [
            len(digits) < 9,
            9 <= len(digits) < 13,
            13 <= len(digits) < 20,
            match[0][0] == "+",
            len(digits) < len(match[0]),
            len(set(digits)) < 3,
            announced > 0,
            announced < 0,
        ]
        found.append((start, end, votes, list(map(int, features)), covered))
    return found


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that each pattern of votes means personal data, by expectation-maximisation.

    ``votes`` has a row for each pattern (-1 no, 0 no opinion, 1 yes) and ``counts`` says how often
    it occurs. Labelers err independently of each other; each has its own rates in both classes.
    """
    private = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(ROUNDS):
        both = np.column_stack([1 - private, private]) * counts[:, None]
        odds = np.log((both[:, 1].sum() + 1) / (both[:, 0].sum() + 1))
        for labeler in range(votes.shape[1]):
            rates = np.array([both[votes[:, labeler] == vote].sum(axis=0) + 1 for vote in (-1, 0, 1)])
            rates /= rates.sum(axis=0)
            odds = odds + np.log(rates[votes[:, labeler] + 1, 1] / rates[votes[:, labeler] + 1, 0])
        private = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return private


def fit_classifier(features: np.ndarray, private: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of each row of features, by logistic regression on probable labels."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights, share = np.zeros(inputs.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(20 * ROUNDS):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        weights += inputs.T @ (share * (private - chance)) - 1e-4 * weights
    return 1 / (1 + np.exp(-inputs @ weights))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans (by pattern) and ``other`` spans of every document row.

    Spans have ``kind``, ``start`` and ``end`` in code points. ``base`` is ordered by kind as in
    ``KINDS``, then by position; ``other`` never overlaps it. Null and empty texts have no spans.
    Votes are counted over all documents; only the counts of the few different vote and feature
    patterns reach the driver.
    """
    candidate = StructType().add("start", "integer").add("end", "integer")
    for name in ("votes", "features"):
        candidate = candidate.add(name, ArrayType(IntegerType()))
    candidate = candidate.add("covered", "boolean")
    returns = StructType().add("base", SPANS).add("candidates", ArrayType(candidate))

    def finder():
        def find(text: str):
            base = pattern_spans(text)
            return base, _candidates(text, base)

        return find

    found = saved(numbered(docs).select("doc_id", per_text(finder, returns)("text").alias("f")).select("doc_id", "f.*"), "numbers")
    patterns = found.select(F.inline("candidates")).groupBy("votes", "features").count().orderBy("votes", "features").collect()
    accepted = []
    if patterns:
        votes, features = (np.array([row[name] for row in patterns]) for name in ("votes", "features"))
        counts = np.array([row["count"] for row in patterns], float)
        chances = fit_classifier(features, reliabilities(votes, counts), counts)
        accepted = sorted({tuple(x) for x, chance in zip(features.tolist(), chances, strict=True) if chance >= 0.5})
    known = F.array(*(F.array(*map(F.lit, x)) for x in accepted)).cast("array<array<int>>")
    others = F.filter("candidates", lambda c: ~c["covered"] & F.array_contains(known, c["features"]))
    spans = F.transform(others, lambda c: F.struct(F.lit("other").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("doc_id", "base", spans.alias("other"))
