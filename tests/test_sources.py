import json
import os

from scorekeep import jobs
from scorekeep.sources.tables import Tables
from tests.oracle import rows_of_spark


def test_results_of_earlier_runs_stay_readable(spark, data_root, sf_small):
    first = jobs.league_standings(spark, sf_small)
    expected = rows_of_spark(first)
    jobs.league_standings(spark, sf_small)
    jobs.league_standings(spark, os.path.join(data_root, "odd"))
    assert rows_of_spark(first) == expected


def test_reports_of_small_keys_are_not_read_back_one_by_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for table, key in ((jobs.league_standings(spark, folder), "league_id"), (jobs.contest_leaderboards(spark, folder), "contest_id")):
        assert len(table.inputFiles()) < table.select(key).distinct().count()
