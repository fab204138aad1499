"""A hand-worked league: 13 matches in two events, one league of three teams, and one
pick'em contest of five tabs scored against event 1.  All names and results are made up
for the test; the expected values were worked out by hand from the scoring rules."""

import os
import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorekeep import jobs, schemas

MATCHES = [
    # match_id, event_id, tag_a, sca, scb, tag_b, stage
    (1, 1, "Ada", 2, 0, "Bo", "S1 Code A Group A"),
    (2, 1, "Cy", 2, 1, "Di", "S1 Code A Group A"),
    (3, 1, "Ada", 2, 1, "Cy", "S1 Code A Group A"),
    (4, 1, "Bo", 0, 2, "Di", "S1 Code A Group A"),
    (5, 1, "Cy", 2, 0, "Di", "S1 Code A Group A"),
    (6, 1, "Ada", 2, 0, "Ed", "S1 Code S Group Stage Group A"),
    (7, 1, "Ed", 2, 1, "Gus", "S1 Code S Group Stage Group A"),
    (8, 1, "Cy", 1, 1, "Flo", "S1 Code S Ro16 Group B"),
    (9, 1, "Ada", 3, 1, "Cy", "S1 Code S Playoffs Ro8"),
    (10, 1, "Ada", 4, 2, "Gus", "S1 Code S Playoffs Final"),
    (11, 1, "Bo", 2, 0, "Ed", "S1 Qualifier"),
    (12, 2, "Bo", 3, 2, "Ada", "Super Tournament 1 Main Event Ro16"),
    (13, 2, "Bo", 1, 3, "Di", "Super Tournament 1 Main Event Ro8"),
]

TABS = {
    "Ro24": [["", "", "Ann", "Ben", "Cat"], ["Group A"], ["ada", "T", "x", "x"],
             ["bo", "Z", "", "x", "x"], ["cy", "P", "x"], ["di", "Z", "", "", "x"]],
    "Ro16": [["", "", "Ann", "Ben", "Cat"], ["Group A"], ["ada", "T", "x"],
             ["ed", "P", "x", "x"], ["gus", "Z", "x"], [], ["Group B"], ["Cy", "P", "", "", "x"]],
    "Ro8": [["", "", "Ann", "Ben", "Cat"], ["Match 1"], ["ada", "T", "x", "x"],
            ["cy", "P", "", "", "x"], ["score", "", "3-1", "3-0", "3-1"]],
    "Ro4": [["", "", "Ann", "Ben", "Cat"], ["Match 1"], ["ada", "T", "x"], ["score", "", "4-0"]],
    "Final": [["", "", "Ann", "Ben", "Cat"], ["Match 1"], ["ada", "T", "", "x"],
              ["gus", "Z", "x", "", "x"], ["score", "", "4-2", "4-2", "4-3"]],
}


def write_tables(spark, folder, matches=MATCHES, tabs=TABS, roster=None):
    start = dt.datetime(2024, 1, 1)
    log = [
        (mid, ev, start + dt.timedelta(days=mid), start + dt.timedelta(days=mid, hours=1),
         (None, a), (None, b), sa, sb, (stage,))
        for mid, ev, a, sa, sb, b, stage in matches
    ]
    spark.createDataFrame(log, schemas.MATCH_LOG).write.parquet(f"{folder}/match_log.parquet")
    spark.createDataFrame([(1, 1, "Season 1"), (1, 2, "Season 1")], schemas.SEASON_EVENTS).write.parquet(
        f"{folder}/season_events.parquet"
    )
    roster = roster or ["", "Red, Blue, Green", "ada, bo, ed", "zed, di, gus"]
    spark.createDataFrame(
        [(1, 1, i, line) for i, line in enumerate(roster)], schemas.ROSTER_LINES
    ).write.parquet(f"{folder}/roster_lines.parquet")
    spark.createDataFrame(
        [(1, 1, "Golden pick'em", "B:F", start)], schemas.CONTESTS
    ).write.parquet(f"{folder}/contests.parquet")
    rows = [(1, r, i, cells) for r, tab in tabs.items() for i, cells in enumerate(tab)]
    spark.createDataFrame(rows, schemas.SHEET_ROWS).write.parquet(f"{folder}/sheet_rows.parquet")
    spark.createDataFrame([("Red", "red.png")], schemas.TEAM_LOGOS).write.parquet(
        f"{folder}/team_logos.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_player_matches_shape(spark, league):
    pm = jobs.player_matches(spark, league)
    assert pm.count() == 24


def test_player_event_points(spark, league):
    got = rows(jobs.player_event_points(spark, league), ["event_id", "player"])
    assert got == [
        (1, "ada", 30, 13, 4, 39),
        (1, "bo", 5, 0, 4, 1),
        (1, "cy", 15, 7, 7, 15),
        (1, "di", 5, 3, 4, 4),
        (1, "ed", 10, 2, 3, 9),
        (1, "flo", 15, 1, 1, 15),
        (1, "gus", 25, 3, 6, 22),
        (2, "ada", 5, 2, 3, 4),
        (2, "bo", 10, 4, 5, 9),
        (2, "di", 15, 3, 1, 17),
    ]


def test_standings_and_logos(spark, league):
    got = rows(jobs.league_standings(spark, league), [F.desc("points"), "team"])
    assert got == [(1, "Red", 43, 1), (1, "Blue", 31, 2), (1, "Green", 31, 2)]
    logos = rows(jobs.standings_with_logos(spark, league), ["team"])
    assert logos == [(1, "Blue", 31, 2, None), (1, "Green", 31, 2, None), (1, "Red", 43, 1, "red.png")]


def test_results_order(spark, league):
    got = rows(jobs.league_results(spark, league), ["position"])
    assert got == [
        (1, "ada", "Red", 35, 15, 7, 43, 1),
        (1, "zed", "Red", 0, 0, 0, 0, 2),
        (1, "gus", "Green", 25, 3, 6, 22, 3),
        (1, "di", "Blue", 20, 6, 5, 21, 4),
        (1, "bo", "Blue", 15, 4, 9, 10, 5),
        (1, "ed", "Green", 10, 2, 3, 9, 6),
        (1, "cy", "no team", 15, 7, 7, 15, 7),
        (1, "flo", "no team", 15, 1, 1, 15, 8),
    ]


def test_standings_after_each_event(spark, league):
    assert rows(jobs.standings_history(spark, league), ["event_no", "team"]) == [
        (1, 1, 1, "Blue", 5, 3),
        (1, 1, 1, "Green", 31, 2),
        (1, 1, 1, "Red", 39, 1),
        (1, 2, 2, "Blue", 31, 2),
        (1, 2, 2, "Green", 31, 2),
        (1, 2, 2, "Red", 43, 1),
    ]


def test_head_to_head(spark, league):
    assert rows(jobs.head_to_head(spark, league), ["player_1", "player_2"]) == [
        ("ada", "bo", 2, 1, 1, 4, 3),
        ("ada", "cy", 2, 2, 0, 5, 2),
        ("ada", "ed", 1, 1, 0, 2, 0),
        ("ada", "gus", 1, 1, 0, 4, 2),
        ("bo", "di", 2, 0, 2, 1, 5),
        ("cy", "di", 2, 2, 0, 4, 1),
        ("cy", "flo", 1, 0, 1, 1, 1),
        ("ed", "gus", 1, 1, 0, 2, 1),
    ]


def test_win_streaks_and_form(spark, league):
    streaks = jobs.player_win_streaks(spark, league).select("player", "longest", "current", "matches")
    assert rows(streaks, ["player"]) == [
        ("ada", 5, 0, 6),
        ("bo", 1, 0, 4),
        ("cy", 1, 0, 5),
        ("di", 1, 1, 4),
        ("ed", 1, 1, 2),
        ("flo", 0, 0, 1),
        ("gus", 0, 0, 2),
    ]
    form = jobs.player_rolling_form(spark, league).where("player = 'cy'").select("match_id", "n", "form")
    assert rows(form, ["match_id"]) == [(2, 1, 1.0), (3, 2, 0.5), (5, 3, 2 / 3), (8, 4, 0.5), (9, 5, 0.4)]


def test_picks_and_leaderboard(spark, league):
    assert jobs.sheet_picks(spark, league).count() == 18
    table = rows(jobs.predictor_round_table(spark, league), ["predictor"])
    assert table == [
        (1, "ann", 3, 3, 3, 0, 0, 9),
        (1, "ben", 1, 1, 2, None, 3, 7),
        (1, "cat", 0, 0, 0, None, 0, 0),
    ]
    board = rows(jobs.contest_leaderboards(spark, league), ["place", "predictor"])
    assert board == [(1, "ann", 9, 1), (1, "ben", 7, 2), (1, "cat", 0, 3)]


def test_latest_round_and_champion(spark, league):
    status = rows(jobs.event_update_status(spark, league).select("event_id", "latest_round"), ["event_id"])
    # The qualifier is the newest match of event 1 although it does not score.
    assert status == [(1, "S1 Qualifier"), (2, "Super Tournament 1 Main Event Ro8")]
    champs = rows(jobs.event_champions(spark, league), ["event_id"])
    assert champs == [(1, 10, "ada", "gus", "4-2")]


def test_export_round_trip(spark, league):
    exported = jobs.export_player_matches(spark, league)
    direct = jobs._League(spark, league).player_matches()
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, direct.collect()))


def test_status_text_has_one_line_per_event(spark, league):
    from scorekeep import workspace

    jobs.event_update_status(spark, league)
    runs = os.path.dirname(workspace.output_path(spark, "event_update_status_text", league)).removeprefix("file:")
    text = spark.read.text(os.path.join(runs, max(os.listdir(runs))))
    lines = rows(text.select("event_id", "value"), ["event_id"])
    assert [e for e, _ in lines] == [1, 2]
    assert lines[0][1].endswith("<br><br>Latest round: S1 Qualifier")
    assert lines[1][1].endswith("<br><br>Latest round: Super Tournament 1 Main Event Ro8")
    assert all(v.startswith("Updated: ") for _, v in lines)
