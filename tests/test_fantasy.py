import os

import pytest
from pyspark.sql import functions as F

from scorekeep import jobs
from scorekeep.plans import fantasy, fantasy_sql
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.player_event_points, fantasy_sql.PLAYER_EVENT_POINTS_SQL),
        (jobs.roster_slots, fantasy_sql.ROSTER_SLOTS_SQL),
        (jobs.league_standings, fantasy_sql.LEAGUE_STANDINGS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.league_results, fantasy_sql.LEAGUE_RESULTS_SQL),
        (jobs.league_event_results, fantasy_sql.LEAGUE_EVENT_RESULTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_results_of_many_blocks(spark, folder, con, monkeypatch, job, sql):
    monkeypatch.setattr(fantasy, "BLOCK_ROWS", 7)
    assert_same(job(spark, folder), con, sql)


def test_rows_of_a_large_season_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(fantasy, "BLOCK_ROWS", 20)
    slots = spark.range(40).selectExpr("id league_id", "1L season_id", "1L slot", "'Red' team", "concat('p', id) player")
    points = spark.range(100).selectExpr("5L event_id", "1L season_id", "concat('p', id) player", *[f"id {m}" for m in fantasy.MEASURES])
    seasons = spark.createDataFrame([(1, 5)], "season_id long, event_id long")
    results = fantasy.league_results(slots, points.drop("event_id"))
    for rows in (results, fantasy.league_event_results(slots, points.drop("season_id"), seasons).where("team = 'no team'")):
        tasks = rows.select("league_id", F.spark_partition_id().alias("task")).groupBy("task").count().collect()
        assert len(tasks) >= 5 and max(task["count"] for task in tasks) < 2_000
    places = results.select("league_id", F.spark_partition_id().alias("task")).distinct()
    assert results.count() == 4_000 and places.count() == 40
