"""From the match fetch log to valued per-player match rows.

``match_log`` holds one row per fetch of a match.  The newest fetch of each match is its
current record; scoring stages are classified into rounds; invalid matches are set aside
with a reason; the valid ones are mirrored into one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekeep.functions.scoring import side_a_winloss
from scorekeep.functions.stages import classify
from scorekeep.operators.latest import latest_per_key
from scorekeep.rules import DEFAULT_RULES, Rules

CURRENT_COLUMNS = [
    "match_id",
    "event_id",
    "played_at",
    "fetched_at",
    "id_a",
    "tag_a",
    "id_b",
    "tag_b",
    "sca",
    "scb",
    "fullname",
]


def flatten_fetches(match_log: DataFrame) -> DataFrame:
    """The fetch log with the nested player and stage fields flattened."""
    return match_log.select(
        "match_id",
        "event_id",
        "played_at",
        "fetched_at",
        F.col("pla.id").alias("id_a"),
        F.col("pla.tag").alias("tag_a"),
        F.col("plb.id").alias("id_b"),
        F.col("plb.tag").alias("tag_b"),
        "sca",
        "scb",
        F.col("eventobj.fullname").alias("fullname"),
    )


def current_matches(match_log: DataFrame) -> DataFrame:
    """One flattened row per match_id: its latest fetch, values copied unchanged."""
    return latest_per_key(flatten_fetches(match_log), ["match_id"], "fetched_at").select(
        *CURRENT_COLUMNS
    )


def match_versions(match_log: DataFrame) -> DataFrame:
    """The first and the last fetch of every match, flattened, with ``final`` to tell them apart."""
    fetches = flatten_fetches(match_log)
    record = F.struct(*[F.col(name) for name in CURRENT_COLUMNS if name != "match_id"])
    both = fetches.groupBy("match_id").agg(
        F.min_by(record, "fetched_at").alias("first"), F.max_by(record, "fetched_at").alias("last")
    )
    versions = F.array(
        F.struct(F.lit(False).alias("final"), F.col("first").alias("record")),
        F.struct(F.lit(True).alias("final"), F.col("last").alias("record")),
    )
    return both.select("match_id", F.inline(versions)).select("match_id", "record.*", "final")


def stage_rounds(match_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct stage name with its scoring flag, round and round value."""
    names = match_log.select(F.col("eventobj.fullname").alias("fullname")).distinct()
    return classify(names, "fullname", rules).select(
        "fullname",
        "scoring",
        "super",
        "round",
        "round_value",
        (~F.col("scoring") | F.col("round_value").isNotNull()).alias("valid"),
    )


def _quarantine_reason() -> F.Column:
    return (
        F.when(F.col("round_value").isNull(), F.lit("unknown_round"))
        .when(F.col("sca").isNull() | F.col("scb").isNull(), F.lit("missing_score"))
        .when(F.col("sca") + F.col("scb") == 0, F.lit("zero_score"))
        .when(F.col("tag_a").isNull() | F.col("tag_b").isNull(), F.lit("missing_tag"))
    )


def classified_matches(current: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current matches in scoring stages, with round, round value and a quarantine
    reason (null for a match that can be scored)."""
    return (
        classify(current, "fullname", rules)
        .filter(F.col("scoring"))
        .withColumn("reason", _quarantine_reason())
    )


def match_quarantine(classified: DataFrame) -> DataFrame:
    """Scoring-stage matches that cannot be scored, with the first failing check."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "match_id", "event_id", "fullname", "sca", "scb", "tag_a", "tag_b", "reason"
    )


def stage_round_audit(classified: DataFrame) -> DataFrame:
    """Stage names that count but name no known round, with the current matches they cost."""
    unknown = classified.where(F.col("round_value").isNull())
    return unknown.groupBy("event_id", "fullname", "round").agg(F.count(F.lit(1)).cast("long").alias("matches"))


def scored_matches(classified: DataFrame) -> DataFrame:
    """One row per valid scoring match, still in side A / side B form."""
    return classified.filter(F.col("reason").isNull()).drop("reason")


def mirror_sides(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per side; side B gets the swapped scores and
    ``1 - winloss``, so a drawn series counts as a win for side B.  Players are the
    lower-cased tags (blanks kept)."""
    wl = side_a_winloss(F.col("sca"), F.col("scb"))
    sides = F.array(
        F.struct(
            F.lit("A").alias("side"),
            F.lower("tag_a").alias("player"),
            F.col("sca").alias("won"),
            F.col("scb").alias("lost"),
            wl.alias("winloss"),
        ),
        F.struct(
            F.lit("B").alias("side"),
            F.lower("tag_b").alias("player"),
            F.col("scb").alias("won"),
            F.col("sca").alias("lost"),
            (F.lit(1) - wl).alias("winloss"),
        ),
    )
    return scored.select(
        "event_id",
        "match_id",
        F.inline(sides),
        "round",
        F.col("round_value").alias("round_points"),
        *keep,
    )


PLAYER_MATCH_COLUMNS = [
    "event_id",
    "match_id",
    "side",
    "player",
    "won",
    "lost",
    "winloss",
    "round",
    "round_points",
]


def player_matches(match_log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid scoring matches of the current records, two valued rows per match."""
    classified = classified_matches(current_matches(match_log), rules)
    return mirror_sides(scored_matches(classified)).select(*PLAYER_MATCH_COLUMNS)


def recent_matches_topk(current: DataFrame, k: int = 200) -> DataFrame:
    """The newest ``k`` matches of each event; ``recency`` is the 1-based place, newest
    first, with unknown play times after all known ones.

    ``row_number() <= k`` lets the optimizer cut every map task to k rows per event
    before the shuffle, so a huge event sends at most k rows per task.
    """
    w = Window.partitionBy("event_id").orderBy(
        F.col("played_at").desc_nulls_last(), F.col("match_id").desc()
    )
    return (
        current.withColumn("recency", F.row_number().over(w).cast("long"))
        .filter(F.col("recency") <= k)
        .select(
            "event_id",
            "match_id",
            "recency",
            "played_at",
            "fullname",
            "tag_a",
            "tag_b",
            "sca",
            "scb",
        )
    )


def event_update_status(current: DataFrame, key: str = "event_id") -> DataFrame:
    """Per event, or other ``key``, the stage of its newest played match and the refresh time.

    ``max_by`` ignores rows whose ordering key is null, so matches without a play time
    never win; an event with none gets nulls.
    """
    newest = F.when(
        F.col("played_at").isNotNull(), F.struct(F.col("played_at"), F.col("match_id"))
    )
    return current.groupBy(key).agg(
        F.max_by("fullname", newest).alias("latest_round"),
        F.max("played_at").alias("latest_played_at"),
    ).withColumn("updated_at", F.current_timestamp())


STATUS_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def status_line(status: DataFrame, key: str = "event_id") -> DataFrame:
    """The published status text of each event, or other ``key``."""
    return status.select(
        key,
        F.format_string(
            "Updated: %s<br><br>Latest round: %s",
            F.date_format("updated_at", STATUS_TIME),
            F.coalesce(F.col("latest_round"), F.lit("")),
        ).alias("value"),
    )
