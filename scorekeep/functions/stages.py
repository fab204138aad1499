"""Classify a stage name (``eventobj.fullname``) into its round and round value.

A *segment* is the text after the first occurrence of a marker plus one space, up to the
next occurrence of it or the end; words are split on single spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorekeep.rules import DEFAULT_RULES, Rules


def _segment(name: Column, marker: str) -> Column:
    return F.split_part(name, F.lit(marker + " "), F.lit(2))


def _first_word(text: Column) -> Column:
    return F.split_part(text, F.lit(" "), F.lit(1))


def _last_word(text: Column) -> Column:
    return F.substring_index(text, " ", -1)


def is_scoring(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The stage counts for fantasy points: it names one of the scoring markers."""
    return reduce(lambda a, b: a | b, [name.contains(m) for m in rules.scoring_markers])


def is_super(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return name.contains(rules.super_marker)


def stage_round(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Round of a stage; the first rule that applies wins, null when none does."""
    code_s = _segment(name, rules.code_s)
    return (
        F.when(name.contains(rules.code_s_playoffs), _last_word(code_s))
        .when(name.contains(rules.code_s_group_stage), F.lit(rules.group_stage_round))
        .when(name.contains(rules.code_s), _first_word(code_s))
        .when(name.contains(rules.super_marker), _first_word(_segment(name, rules.main_event)))
        .when(name.contains(rules.code_a), F.lit(rules.code_a_round))
    )


def round_value(round_name: Column, super_flag: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Points for reaching a round, less the discount in a super tournament; null for
    a round the rules do not know."""
    base = None
    for name, value in rules.round_values:
        base = (F.when if base is None else base.when)(round_name == name, F.lit(value))
    return (base - F.when(super_flag, F.lit(rules.super_discount)).otherwise(F.lit(0))).cast(
        "long"
    )


def classify(df, name_col: str = "fullname", rules: Rules = DEFAULT_RULES):
    """Add ``scoring``, ``super``, ``round`` and ``round_value`` for the stage column."""
    name = F.col(name_col)
    return (
        df.withColumn("scoring", is_scoring(name, rules))
        .withColumn("super", is_super(name, rules))
        .withColumn("round", stage_round(name, rules))
        .withColumn("round_value", round_value(F.col("round"), F.col("super"), rules))
    )
