"""Scoring rules of the fantasy league and the pick'em contests.

The defaults are the league's published rules; every job takes a ``Rules`` so a league
can change them without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Stage names containing any of these markers count for fantasy points.
    scoring_markers: tuple[str, ...] = ("Code S", "Code A", "Main Event")
    # Marker of a super tournament; its rounds are worth less.
    super_marker: str = "Super Tournament"
    # Markers used to find the round inside a stage name.
    code_s: str = "Code S"
    code_s_playoffs: str = "Code S Playoffs"
    code_s_group_stage: str = "Code S Group Stage"
    code_a: str = "Code A"
    main_event: str = "Main Event"
    # Round of a Code S group stage and of a Code A stage.
    group_stage_round: str = "Ro16"
    code_a_round: str = "Ro24"
    # Value of reaching each round, in bracket order.
    round_values: tuple[tuple[str, int], ...] = (
        ("Ro24", 5),
        ("Ro16", 10),
        ("Ro8", 15),
        ("Ro4", 20),
        ("Final", 25),
    )
    # Points taken off every round of a super tournament.
    super_discount: int = 5
    # Bonus for winning more than half of the deepest round's series.
    advance_bonus: int = 5
    # Pick'em: group rounds score surviving picks, playoff rounds score winners and scores.
    group_rounds: tuple[str, ...] = ("Ro24", "Ro16")
    playoff_rounds: tuple[str, ...] = ("Ro8", "Ro4", "Final")
    # A group player survives with fewer than this many lost series.
    max_group_losses: int = 2
    # A block with exactly ``pair_hits`` hitting picks scores ``pair_points``.
    pair_hits: int = 2
    pair_points: int = 3
    # Playoff pick points: right winner, and one more for the exact series score.
    winner_points: int = 2
    exact_score_points: int = 1

    @property
    def rounds(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.round_values)

    @property
    def round_point_levels(self) -> tuple[int, ...]:
        """Every value ``round_points`` can take: each round, with and without the discount."""
        levels = {v for _, v in self.round_values}
        levels |= {v - self.super_discount for _, v in self.round_values}
        return tuple(sorted(levels))


DEFAULT_RULES = Rules()
