import os

import pytest

from scorekeep import jobs
from scorekeep.plans import predictions_sql, sheets_sql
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
        (jobs.sheet_predictors, sheets_sql.SHEET_PREDICTORS_SQL),
        (jobs.sheet_picks, sheets_sql.SHEET_PICKS_SQL),
        (jobs.sheet_quarantine, sheets_sql.SHEET_QUARANTINE_SQL),
        (jobs.sheet_range_overflow, sheets_sql.SHEET_RANGE_OVERFLOW_SQL),
        (jobs.contest_participation, sheets_sql.CONTEST_PARTICIPATION_SQL),
        (jobs.group_survivors, predictions_sql.GROUP_SURVIVORS_SQL),
        (jobs.playoff_results, predictions_sql.PLAYOFF_RESULTS_SQL),
        (jobs.group_round_scores, predictions_sql.GROUP_ROUND_SCORES_SQL),
        (jobs.playoff_round_scores, predictions_sql.PLAYOFF_ROUND_SCORES_SQL),
        (jobs.score_pick_accuracy, predictions_sql.SCORE_PICK_ACCURACY_SQL),
        (jobs.contest_leaderboards, predictions_sql.CONTEST_LEADERBOARDS_SQL),
        (jobs.predictor_round_table, predictions_sql.PREDICTOR_ROUND_TABLE_SQL),
        (jobs.pick_consensus, predictions_sql.PICK_CONSENSUS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)
