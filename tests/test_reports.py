import os

import pytest

from scorekeep import jobs
from scorekeep.plans import analytics_sql, fantasy_sql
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
        (jobs.league_results, fantasy_sql.LEAGUE_RESULTS_SQL),
        (jobs.league_event_results, fantasy_sql.LEAGUE_EVENT_RESULTS_SQL),
        (jobs.league_event_team_points, fantasy_sql.LEAGUE_EVENT_TEAM_POINTS_SQL),
        (jobs.standings_history, fantasy_sql.STANDINGS_HISTORY_SQL),
        (jobs.standings_with_logos, fantasy_sql.STANDINGS_WITH_LOGOS_SQL),
        (jobs.idle_roster_players, fantasy_sql.IDLE_ROSTER_PLAYERS_SQL),
        (jobs.player_ownership, fantasy_sql.PLAYER_OWNERSHIP_SQL),
        (jobs.roster_anomalies, fantasy_sql.ROSTER_ANOMALIES_SQL),
        (jobs.event_round_summary, analytics_sql.EVENT_ROUND_SUMMARY_SQL),
        (jobs.event_champions, analytics_sql.EVENT_CHAMPIONS_SQL),
        (jobs.event_placements, analytics_sql.EVENT_PLACEMENTS_SQL),
        (jobs.player_career_stats, analytics_sql.PLAYER_CAREER_STATS_SQL),
        (jobs.head_to_head, analytics_sql.HEAD_TO_HEAD_SQL),
        (jobs.player_win_streaks, analytics_sql.PLAYER_WIN_STREAKS_SQL),
        (jobs.player_rolling_form, analytics_sql.PLAYER_ROLLING_FORM_SQL),
        (jobs.score_corrections, analytics_sql.SCORE_CORRECTIONS_SQL),
        (jobs.late_fetch_report, analytics_sql.LATE_FETCH_REPORT_SQL),
        (jobs.tag_variants, analytics_sql.TAG_VARIANTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)
