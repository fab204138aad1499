"""Scoring arithmetic shared by the fantasy and pick'em jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorekeep.rules import DEFAULT_RULES, Rules


def side_a_winloss(sca: Column, scb: Column) -> Column:
    """1 when side A won more games, else 0; a drawn series gives A 0 (and B 1)."""
    return (sca > scb).cast("long")


def is_loss(won: Column, lost: Column) -> Column:
    """A loss is strictly fewer games won than lost; a draw is no loss."""
    return won < lost


def tie_average_rank(higher: Column, tied: Column) -> Column:
    """Rank of a value with ``higher`` values above it and ``tied`` equal values (itself
    included): the truncated average of the tied positions, ``floor(h + (t + 1) / 2)``."""
    return ((F.lit(2) * higher + tied + F.lit(1)) / F.lit(2)).cast("long")


def block_points(hits: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Group-round block points: one per hit, except exactly ``pair_hits`` hits."""
    return F.when(hits == rules.pair_hits, F.lit(rules.pair_points)).otherwise(hits).cast("long")


def playoff_pick_points(winner_ok: Column, score_ok: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.lit(rules.winner_points) * winner_ok.cast("long")
        + F.lit(rules.exact_score_points) * score_ok.cast("long")
    )


SCORE_PATTERN = r"^[0-9]+-[0-9]+$"


def is_score_text(cell: Column) -> Column:
    """The cell holds two integers joined by '-', like ``3-1``."""
    return cell.rlike(SCORE_PATTERN)


def score_part(cell: Column, part: int) -> Column:
    """Won (part 1) or lost (part 2) of a score cell; null when the cell is no score."""
    return F.when(is_score_text(cell), F.split_part(cell, F.lit("-"), F.lit(part)).try_cast("long"))
