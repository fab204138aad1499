"""Name repairs, draft guide, corrections and series histories against independent versions."""

import os

import pytest

from scorekeep import jobs
from scorekeep.plans import fantasy_sql, matches_sql, predictions_sql, repairs
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.standings_corrections, fantasy_sql.STANDINGS_CORRECTIONS_SQL),
        (jobs.draft_guide, fantasy_sql.DRAFT_GUIDE_SQL),
        (jobs.stage_round_audit, matches_sql.STAGE_ROUND_AUDIT_SQL),
        (jobs.predictor_history, predictions_sql.PREDICTOR_HISTORY_SQL),
        (jobs.league_results, fantasy_sql.LEAGUE_RESULTS_SQL),
        (jobs.shared_tag_points, fantasy_sql.SHARED_TAG_POINTS_SQL),
        (jobs.crowd_scores, predictions_sql.CROWD_SCORES_SQL),
        (jobs.scored_sheets, predictions_sql.SCORED_SHEETS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_against_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def edits(a, b):
    """0 or 1 if the texts are equal or one edit apart, else 2."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return 2
    same = len(short) == len(long)
    return 1 if any(short[:i] + long[i : i + 1] + short[i + same :] == long for i in range(len(long))) else 2


def repaired(name, players):
    """The row that a name gives among the players it is compared with, or None."""
    if name in players:
        return None
    near = min(((edits(name.lower().strip(" "), p), p.encode(), p) for p in players), default=(2,))
    return (near[2], near[0]) if near[0] < 2 else (None, None)


def test_name_repairs_equal_a_comparison_of_all_names(spark, folder):
    tables = jobs.Tables(spark, folder)
    events, seasons = {}, {}
    for row in jobs.player_matches(spark, folder).select("event_id", "player").distinct().collect():
        events.setdefault(row.event_id, set()).add(row.player)
    for row in tables.season_events().collect():
        seasons.setdefault(row.season_id, set()).update(events.get(row.event_id, ()))
    contests = {row.contest_id: row.event_id for row in tables.contests().collect()}
    expected = {}
    for row in jobs.roster_slots(spark, folder).collect():
        expected["roster", row.league_id, row.player] = repaired(row.player, seasons.get(row.season_id, set()))
    for row in jobs.sheet_picks(spark, folder).collect():
        expected["sheet", row.contest_id, row.player] = repaired(row.player, events.get(contests.get(row.contest_id), set()))
    found = jobs.name_repairs(spark, folder)
    assert sorted(map(str, rows_of_spark(found))) == sorted(str((*key, *own)) for key, own in expected.items() if own)


def test_repairs_of_short_and_foreign_names(spark):
    # Made-up names.
    players = ["ox", "éclair", "a", "ob", "日本"]
    names = [" OX ", "ov", "eclair", "", "bbb", "日", "ox", "éclairs"]
    matches = spark.createDataFrame([(1, player) for player in players], "event_id long, player string")
    slots = spark.createDataFrame([(7, 5, name) for name in names], "league_id long, season_id long, player string")
    picks = spark.createDataFrame([(9, "ox")], "contest_id long, player string")
    seasons = spark.createDataFrame([(5, 1)], "season_id long, event_id long")
    contests = spark.createDataFrame([], "contest_id long, event_id long")
    found = {(row.source, row.name): (row.suggestion, row.edits) for row in repairs.name_repairs(slots, picks, matches, seasons, contests).collect()}
    assert found == {
        ("roster", " OX "): ("ox", 0),
        ("roster", "ov"): ("ob", 1),
        ("roster", "eclair"): ("éclair", 1),
        ("roster", ""): ("a", 1),
        ("roster", "bbb"): (None, None),
        ("roster", "日"): ("a", 1),
        ("roster", "éclairs"): ("éclair", 1),
        ("sheet", "ox"): (None, None),
    }
