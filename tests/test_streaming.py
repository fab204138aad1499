"""Streaming jobs against their batch counterparts, over fetch files split into many
small files that arrive in shuffled order, with a stop and restart half-way."""

import os
import random

import pytest
from pyspark.sql import functions as F

from scorekeep import jobs, schemas
from scorekeep.streaming import current_table
from scorekeep.streaming import jobs as streaming
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """The odd match log cut into 12 files written in shuffled order, in two folders:
    the first holds half of the files, the second all of them."""
    src = os.path.join(data_root, "odd")
    log = spark.read.parquet(os.path.join(src, "match_log.parquet"))
    parts = log.withColumn("_p", (F.rand(7) * 12).cast("int"))
    root = tmp_path_factory.mktemp("landing")
    order = list(range(12))
    random.Random(3).shuffle(order)
    half, full = root / "half", root / "full"
    for i, p in enumerate(order):
        piece = parts.filter(F.col("_p") == p).drop("_p")
        for folder in ([half, full] if i < 6 else [full]):
            piece.coalesce(1).write.mode("overwrite").parquet(str(root / "tmp" / f"{p}"))
            for f in os.listdir(root / "tmp" / f"{p}"):
                if f.endswith(".parquet"):
                    os.makedirs(folder, exist_ok=True)
                    os.link(root / "tmp" / f"{p}" / f, folder / f"match_log-{i:02d}.parquet")
    return src, str(half), str(full), root


def _restartable(run, landing, name):
    src, half, full, root = landing
    out = str(root / name / "out")
    # First run sees half of the files, the second run the rest with the same output folder.
    os.makedirs(root / name / "live", exist_ok=True)
    live = root / name / "live"
    for f in sorted(os.listdir(half)):
        os.link(os.path.join(half, f), live / f)
    run(str(live), out)
    for f in sorted(os.listdir(full)):
        if not (live / f).exists():
            os.link(os.path.join(full, f), live / f)
    return run(str(live), out)


def test_upsert_stream_equals_current_matches(spark, landing):
    src = landing[0]

    def run(source, out):
        return streaming.match_upsert_stream(spark, source, max_files=2, out_dir=out)

    got = _restartable(run, landing, "upsert")
    assert rows_of_spark(got) == rows_of_spark(jobs.matches.current_matches(jobs.Tables(spark, src).match_log()))


def test_live_standings_equal_batch_standings(spark, landing):
    src = landing[0]

    def run(source, out):
        return streaming.live_league_standings_stream(
            spark, source, static_dir=src, max_files=3, out_dir=out
        )

    got = _restartable(run, landing, "standings")
    lg = jobs._League(spark, src)
    expected = jobs._standings(lg)
    assert rows_of_spark(got.select(*expected.columns)) == rows_of_spark(expected)


def test_daily_counts_equal_batch_counts(spark, landing):
    src = landing[0]

    def run(source, out):
        return streaming.daily_match_counts_stream(spark, source, max_files=4, out_dir=out)

    got = _restartable(run, landing, "daily")
    lg = jobs._League(spark, src)
    expected = streaming.daily_counts(lg.current(), lg.rules)
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_daily_counts_survive_a_replayed_batch(spark, landing):
    """A stop after a batch's output was written but before its commit was recorded makes
    the restart replay that batch; the counts must not change by it."""
    src, half, full, root = landing
    out = str(root / "replay" / "out")
    cp = os.path.join(out, "progress")
    live = root / "replay" / "live"
    os.makedirs(live, exist_ok=True)
    for f in sorted(os.listdir(half)):
        os.link(os.path.join(half, f), live / f)

    def run():
        return streaming.daily_match_counts_stream(
            spark, str(live), max_files=4, out_dir=out
        )

    run()
    commits = sorted(int(n) for n in os.listdir(os.path.join(cp, "commits")) if n.isdigit())
    # As after a crash before the commit was recorded: neither the marker nor the
    # local file system's checksum beside it exists.
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        marker = os.path.join(cp, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    for f in sorted(os.listdir(full)):
        if not (live / f).exists():
            os.link(os.path.join(full, f), live / f)
    got = run()
    lg = jobs._League(spark, src)
    assert rows_of_spark(got) == rows_of_spark(streaming.daily_counts(lg.current(), lg.rules))


def test_a_table_stored_as_a_folder_is_read_whole(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "match_log.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "in" / "match_log.parquet"))
    got = streaming.match_upsert_stream(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert got.count() == log.select("match_id").distinct().count()


def test_a_match_that_changes_its_event_stays_one_row_and_days_are_utc(spark, tmp_path):
    def fetch(event, hour):
        return f"""select 1L match_id, {event}L event_id, timestamp'2030-01-02 01:00:00Z' played_at,
            timestamp'2030-01-05 {hour}:00:00Z' fetched_at, struct(1L id, 'ox' tag) pla, struct(2L id, 'yak' tag) plb,
            2L sca, 1L scb, struct('2030 Cup Code S Ro16 Group A' fullname) eventobj"""

    source, out = tmp_path / "in", str(tmp_path / "out")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for i, (event, hour) in enumerate([(5, "01"), (6, "02")]):
            spark.sql(fetch(event, hour)).write.parquet(str(source / f"match_log-{i}.parquet"))
            matches = streaming.match_upsert_stream(spark, str(source), out_dir=out).collect()
            assert [row.event_id for row in matches] == [event]
        days = streaming.daily_match_counts_stream(spark, str(source), out_dir=f"{out}-days").collect()
        assert [(str(row.day), row.matches, row.games) for row in days] == [("2030-01-02", 1, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_batch_leaves_correct_standings_and_one_row_per_match(spark, landing, tmp_path, monkeypatch):
    """After each batch the tables are as if computed from the fetches so far; a fetch that stands in no
    batch yet doesn't count.  Runs merge after every second batch here."""
    monkeypatch.setattr(current_table, "RUNS_A_LEVEL", 2)
    src, _, full, _ = landing
    tables, out = jobs.Tables(spark, src), str(tmp_path)
    live = streaming.LiveStandings(tables, f"{out}/standings")
    live.start()
    table, seen = current_table.CurrentMatchesTable(spark, f"{out}/matches"), []
    slots = jobs.fantasy.roster_slots(tables.roster_lines())
    for batch, name in enumerate(sorted(os.listdir(full))[:5]):
        seen.append(os.path.join(full, name))
        log = spark.read.schema(schemas.MATCH_LOG)
        fetches = jobs.matches.flatten_fetches(log.parquet(seen[-1]))
        for _ in range(2 if batch == 3 else 1):  # batch 3 is replayed
            table.merge(fetches, batch)
            live.update(table, fetches, batch)
        points = jobs.fantasy.player_event_points(jobs.matches.player_matches(log.parquet(*seen)))
        expected = jobs.fantasy.league_standings(slots, jobs.fantasy.season_points(points, tables.season_events()))
        assert rows_of_spark(live.read()) == rows_of_spark(expected)
        assert rows_of_spark(table.read()) == rows_of_spark(jobs.matches.current_matches(log.parquet(*seen)))
        assert len(table._runs()) <= 3
    table.compact(4)
    assert table.versions().count() == table.read().select("match_id").distinct().count()
