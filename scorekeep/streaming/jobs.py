"""Streaming jobs: match upserts, live league standings and daily match counts.

Each job reads fetch files as a stream, merges everything new into a table of current matches, and
returns its result from that table. A stream's progress is kept beside the table it belongs to, so
a later run, also in a new session, goes on where the last one stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorekeep import schemas, workspace
from scorekeep.operators.latest import latest_per_key
from scorekeep.plans import fantasy, matches
from scorekeep.rules import DEFAULT_RULES, Rules
from scorekeep.sources.tables import Tables
from scorekeep.streaming.current_table import CurrentMatchesTable, read_if_there

SECONDS_PER_DAY = 86_400
LIVE_STANDINGS = T.StructType([*schemas.STANDINGS.fields, T.StructField("batch", T.LongType())])


def fetch_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Fetches from the files ``match_log*.parquet`` of a folder, or from the files inside
    folders of such a name, as a table of many parts is stored."""
    reader = spark.readStream.schema(schemas.MATCH_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return matches.flatten_fetches(reader.parquet(f"{source_dir.rstrip('/')}/match_log*.parquet"))


def _folder(spark: SparkSession, job: str, source_dir: str, out_dir: str | None) -> str:
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return (out_dir or f"{workspace.output_root(spark)}/{job}/{tag}").rstrip("/")


def _merged(
    spark: SparkSession,
    source_dir: str,
    max_files: int | None,
    out: str,
    after_batch: Callable[[CurrentMatchesTable, DataFrame, int], None] | None = None,
) -> CurrentMatchesTable:
    """Merge all fetches that are new to a job into its table of matches.  ``after_batch`` is called with the
    table, the fetches and the number of each batch that has been merged."""
    table, last = CurrentMatchesTable(spark, f"{out}/matches"), []

    def merge(rows: DataFrame, batch_id: int) -> None:
        table.merge(rows, batch_id)
        if after_batch:
            after_batch(table, rows, batch_id)
        last[:] = [batch_id]

    query = (
        fetch_stream(spark, source_dir, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if last:
        table.compact(last[0])
    return table


def match_upsert_stream(
    spark: SparkSession, source_dir: str, max_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """The current matches, kept up to date by merging every batch of fetches."""
    return _merged(spark, source_dir, max_files, _folder(spark, "match_upsert_stream", source_dir, out_dir)).read()


class LiveStandings:
    """League tables that follow the matches: each batch adds new tables for the leagues it touches."""

    def __init__(self, tables: Tables, path: str, rules: Rules = DEFAULT_RULES):
        self.path, self.rules, self.spark = path, rules, tables.spark
        self.slots = fantasy.roster_slots(tables.roster_lines())
        self.pairs = fantasy.season_event_pairs(tables.season_events())

    def _write(self, slots: DataFrame, current: DataFrame, pairs: DataFrame, batch_id: int) -> None:
        scored = matches.scored_matches(matches.classified_matches(current, self.rules))
        sides = matches.mirror_sides(scored).select(*matches.PLAYER_MATCH_COLUMNS)
        points = fantasy.season_points(fantasy.player_event_points(sides, self.rules), pairs)
        fantasy.league_standings(slots, points).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def start(self) -> None:
        """Write the tables of all leagues before any match, unless there are some."""
        if read_if_there(self.spark.read.schema(schemas.STANDINGS).parquet, self.path) is None:
            self._write(self.slots, self.spark.createDataFrame([], schemas.CURRENT_MATCHES), self.pairs, -1)

    def update(self, table: CurrentMatchesTable, rows: DataFrame, batch_id: int) -> None:
        """Compute the seasons anew that have an event in which a match of the batch is, or was before."""
        versions = table.versions()
        changed = versions.join(rows.select("match_id").distinct(), "match_id", "left_semi").select("event_id").distinct()
        seasons = workspace.saved(self.pairs.join(changed, "event_id").select("season_id").distinct(), "touched-seasons")
        pairs = self.pairs.join(seasons, "season_id", "left_semi")
        involved = versions.join(pairs.select("event_id").distinct(), "event_id", "left_semi").select("match_id").distinct()
        current = latest_per_key(versions.join(involved, "match_id", "left_semi"), ["match_id"], "fetched_at")
        self._write(self.slots.join(seasons, "season_id", "left_semi"), current, pairs, batch_id)

    def read(self) -> DataFrame:
        """The newest table of every league."""
        rows = self.spark.read.schema(LIVE_STANDINGS).parquet(self.path)
        newest = rows.groupBy("league_id").agg(F.max("batch").alias("batch"))
        return rows.join(newest, ["league_id", "batch"]).select(*schemas.STANDINGS.fieldNames())


def live_league_standings_stream(
    spark: SparkSession,
    source_dir: str,
    static_dir: str | None = None,
    max_files: int | None = None,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """League standings, updated with every batch of fetches; rosters and seasons are static tables."""
    out = _folder(spark, "live_league_standings_stream", source_dir, out_dir)
    standings = LiveStandings(Tables(spark, static_dir or source_dir), f"{out}/standings", rules)
    standings.start()
    _merged(spark, source_dir, max_files, out, standings.update)
    return standings.read()


def daily_counts(current: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid matches and games per UTC day of play, whatever the session's time zone."""
    scored = matches.scored_matches(matches.classified_matches(current, rules))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("played_at") / SECONDS_PER_DAY).cast("int"))
    return (
        scored.filter(F.col("played_at").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("matches"),
            F.sum(F.col("sca") + F.col("scb")).cast("long").alias("games"),
        )
    )


def daily_match_counts_stream(
    spark: SparkSession,
    source_dir: str,
    max_files: int | None = None,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Valid matches and games per UTC day of play, corrected as later fetches arrive."""
    out = _folder(spark, "daily_match_counts_stream", source_dir, out_dir)
    return daily_counts(_merged(spark, source_dir, max_files, out).read(), rules)
