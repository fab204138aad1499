import pytest

from scorekeep import jobs
from scorekeep.plans import matches_sql
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.current_matches, matches_sql.CURRENT_MATCHES_SQL),
        (jobs.stage_rounds, matches_sql.STAGE_ROUNDS_SQL),
        (jobs.match_quarantine, matches_sql.MATCH_QUARANTINE_SQL),
        (jobs.player_matches, matches_sql.PLAYER_MATCHES_SQL),
        (jobs.recent_matches_topk, matches_sql.RECENT_MATCHES_TOPK_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)


def test_player_matches_properties(spark, folder):
    pm = jobs.player_matches(spark, folder)
    from pyspark.sql import functions as F

    per_match = pm.groupBy("match_id").agg(
        F.count("*").alias("n"), F.sum("winloss").alias("w"), F.sum("won").alias("gw"),
        F.sum("lost").alias("gl"),
    )
    bad = per_match.filter((F.col("n") != 2) | (F.col("w") != 1) | (F.col("gw") != F.col("gl")))
    assert bad.count() == 0
