"""Marked stretches of text: their type and how they are written as text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SPAN = StructType().add("kind", "string").add("start", "integer").add("end", "integer")
SPANS = ArrayType(SPAN)


def written(spans: str | Column) -> Column:
    """``kind:start:end`` of every span in its order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str | Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlap_with(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Test of whether a stretch (start, end) shares a character with any of the spans.

    The spans are sorted once, so that each test takes a search among them instead of a pass.
    """
    ordered = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in ordered]
    reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps
