"""Edge cases of the scoring rules, each on a few made-up rows."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from scorekeep import jobs
from scorekeep.functions.scoring import block_points, score_part
from scorekeep.functions.stages import classify
from scorekeep.operators.ranking import average_tie_rank
from scorekeep.plans import analytics, matches, ratings
from tests.test_golden import MATCHES, TABS, write_tables


@pytest.mark.parametrize(
    "points, ranks",
    [([9, 9, 5], [1, 1, 3]), ([9, 9, 9, 5], [2, 2, 2, 4]), ([9, 7, 7, 7, 7], [1, 3, 3, 3, 3]), ([0] * 5, [3] * 5)],
)
def test_tie_rank(spark, points, ranks):
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate(points)], "g long, i long, points long")
    got = average_tie_rank(df, ["g"], "points").orderBy("i").select("rank").collect()
    assert [r[0] for r in got] == ranks


def test_block_points(spark):
    df = spark.createDataFrame([(h,) for h in range(5)], "h long")
    assert [r[0] for r in df.select(block_points(F.col("h"))).collect()] == [0, 1, 3, 3, 4]


def test_score_cells(spark):
    df = spark.createDataFrame([("3-1",), ("",), ("1-3",), ("3:1",), ("3-1-0",), (" ",)], "c string")
    got = df.select(score_part(F.col("c"), 1), score_part(F.col("c"), 2)).collect()
    assert [tuple(r) for r in got] == [(3, 1), (None, None), (1, 3), (None, None), (None, None), (None, None)]


def test_stage_rules(spark):
    names = [
        "X Code S Ro32 Group A", "X Code S", "Other Cup Main Event Ro8",
        "S1 Code S Playoffs Ro8", "Super Tournament 2 Main Event Ro24 Group C", "Open 3 Playoffs Ro24",
    ]
    df = classify(spark.createDataFrame([(n,) for n in names], "fullname string"))
    got = {r["fullname"]: (r["scoring"], r["round"], r["round_value"]) for r in df.collect()}
    assert got["X Code S Ro32 Group A"] == (True, "Ro32", None)
    assert got["X Code S"] == (True, "", None)
    assert got["Other Cup Main Event Ro8"] == (True, None, None)
    assert got["S1 Code S Playoffs Ro8"] == (True, "Ro8", 15)
    assert got["Super Tournament 2 Main Event Ro24 Group C"] == (True, "Ro24", 0)
    assert got["Open 3 Playoffs Ro24"] == (False, None, None)


def test_invalid_matches_are_quarantined(spark, tmp_path):
    extra = [
        (20, 1, "Ann", 0, 0, "Bob", "S1 Code A Group B"),
        (21, 1, "Ann", 2, 0, "Bob", "S1 Code S Ro32 Group A"),
        (22, 1, "Ann", None, 2, "Bob", "S1 Code A Group B"),
        (23, 1, None, 2, 1, "Bob", "S1 Code A Group B"),
    ]
    folder = write_tables(spark, str(tmp_path), MATCHES + extra, TABS)
    q = {r["match_id"]: r["reason"] for r in jobs.match_quarantine(spark, folder).collect()}
    assert q == {20: "zero_score", 21: "unknown_round", 22: "missing_score", 23: "missing_tag"}
    pm = jobs.player_matches(spark, folder)
    assert pm.filter(F.col("match_id") >= 20).count() == 0


def test_draw_counts_for_side_b_but_is_no_loss(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [(1, 1, "a", 1, 1, "b", "S1 Code S Playoffs Ro8")], TABS)
    pm = {r["side"]: r["winloss"] for r in jobs.player_matches(spark, folder).collect()}
    assert pm == {"A": 0, "B": 1}
    results = {r["player"] for r in jobs.playoff_results(spark, folder).collect()}
    assert results == {"a", "b"}


def test_negative_points(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path), [(1, 1, "x", 0, 2, "y", "Super Tournament Main Event Ro24")], TABS
    )
    pts = {r["player"]: r["points"] for r in jobs.player_event_points(spark, folder).collect()}
    assert pts == {"x": -2, "y": 7}


def test_player_on_two_teams_and_short_line(spark, tmp_path):
    roster = ["", "Red, Blue, Green", "ada, ada, ed", "zed, di"]
    folder = write_tables(spark, str(tmp_path), MATCHES, TABS, roster)
    slots = jobs.roster_slots(spark, folder)
    assert slots.count() == 5
    standings = {r["team"]: r["points"] for r in jobs.league_standings(spark, folder).collect()}
    assert standings["Red"] == 43 and standings["Blue"] == 43 + 21


def test_sheet_problems(spark, tmp_path):
    tabs = {
        "Ro8": [["", "", "Ann", "Ben"], ["ada", "T", "x"], ["Match 1"], ["ada", "", "x"],
                ["ada", "T", " ", "x"], ["score", "", "3:1", "3-1-0"]],
        "Ro4": [["", "", "Ann"]],
    }
    folder = write_tables(spark, str(tmp_path), MATCHES, tabs)
    q = sorted(tuple(r) for r in jobs.sheet_quarantine(spark, folder).select("row_no", "position", "cell", "reason").collect())
    assert q == [(1, None, "ada", "player_before_block"), (5, 2, "3:1", "bad_score"), (5, 3, "3-1-0", "bad_score")]
    picks = jobs.sheet_picks(spark, folder).collect()
    # Row 3 has an empty second cell, so it is read as a block header named 'ada'.
    assert sorted((p["match"], p["row_no"], p["predictor"], p["won"]) for p in picks) == [
        ("ada", 4, "ann", None), ("ada", 4, "ben", None)
    ]


def test_elo_rates_each_range_once(spark, data_root, monkeypatch):
    scored = matches.scored_matches(jobs._League(spark, os.path.join(data_root, "sf0.001")).classified())
    calls, rate = spark.sparkContext.accumulator(0), ratings.rate_sequence

    def counted(chunk, prior):
        calls.add(1)
        return rate(chunk, prior)

    monkeypatch.setattr(ratings, "_rate_range", counted)
    ratings.player_elo_ratings(spark, scored, range_rows=10**9).collect()
    assert calls.value == 1


def test_elo_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lg = jobs._League(spark, folder)
    scored = matches.scored_matches(lg.classified())
    got = {r["player"]: (r["rating"], r["matches"]) for r in ratings.player_elo_ratings(spark, scored, range_rows=400).collect()}
    rows = sorted(ratings.elo_matches(scored).collect(), key=lambda r: (r["t"], r["match_id"]))
    rating, count = {}, {}
    for r in rows:
        ra, rb = rating.get(r["a"], 1500.0), rating.get(r["b"], 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        rating[r["a"]] = ra + 32 * (r["sa"] - ea)
        rating[r["b"]] = rb + 32 * ((1 - r["sa"]) - (1 - ea))
        count[r["a"]] = count.get(r["a"], 0) + 1
        count[r["b"]] = count.get(r["b"], 0) + 1
    assert set(got) == set(rating)
    for p, (value, n) in got.items():
        assert math.isclose(value, rating[p], rel_tol=1e-9) and n == count[p]


def test_approximate_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lg = jobs._League(spark, folder)
    pm = lg.player_matches()
    exact = {r[0]: r[1] for r in pm.groupBy("event_id").agg(F.count_distinct("player")).collect()}
    approx = {r[0]: r[1] for r in analytics.event_players_approx(pm).collect()}
    assert set(exact) == set(approx)
    for e, n in exact.items():
        assert (approx[e] == n) if n <= 100 else abs(approx[e] - n) <= 0.05 * n
    points = lg.points()
    by_event = {}
    for r in points.select("event_id", "points").collect():
        by_event.setdefault(r[0], []).append(r[1])
    for r in analytics.event_points_quantiles_approx(points).collect():
        vals = sorted(by_event[r["event_id"]])
        n = len(vals)
        assert r["players"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_series_winner_model_finds_the_stronger_player(spark, tmp_path):
    # Made-up players p0 to p11; the higher the number, the more often they win.
    draw = random.Random(5)
    log = []
    for match_id in range(600):
        a, b = draw.sample(range(12), 2)
        a_wins = draw.random() < 1 / (1 + math.exp(0.8 * (b - a)))
        scores = (2, draw.randint(0, 1)) if a_wins else (draw.randint(0, 1), 2)
        log.append((match_id, 1, f"p{a}", *scores, f"p{b}", "S1 Code A Group A"))
    held_out = jobs.series_winner_model(spark, write_tables(spark, str(tmp_path), log)).collect()
    assert len(held_out) == pytest.approx(120, abs=3)
    won = sum(row.a_won for row in held_out)
    right = sum(row.predicted_a_wins == row.a_won for row in held_out)
    assert right >= max(won, len(held_out) - won) + 0.15 * len(held_out)


def test_series_winner_model_without_decided_matches(spark, tmp_path):
    drawn = [(1, 1, "Ada", 1, 1, "Bo", "S1 Code S Ro16 Group B")]
    result = jobs.series_winner_model(spark, write_tables(spark, str(tmp_path), drawn))
    assert result.collect() == []
    assert "p_a_wins" in result.columns
