"""Who led each league, against standings computed anew for every day."""

import datetime as dt
import os

import pytest

from scorekeep import jobs, schemas
from scorekeep.plans import fantasy_sql, leads
from tests.oracle import duck

DAY = dt.timedelta(days=1)


def leaders_by_day(folder, leagues, step):
    """The leaders of some leagues on every ``step``-th day, from the standings of all that was fetched by then."""
    con = duck(folder)
    some = ",".join(map(str, leagues))
    con.execute(f"CREATE TABLE fetches AS SELECT *, fetched_at::DATE AS day FROM read_parquet('{folder}/match_log.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW roster_lines AS SELECT * FROM read_parquet('{folder}/roster_lines.parquet') WHERE league_id IN ({some})")
    spans = con.sql("""
        SELECT league_id, min(f.day), max(f.day) FROM (SELECT DISTINCT league_id, season_id FROM roster_lines)
        JOIN season_events USING (season_id) JOIN fetches e USING (event_id) JOIN fetches f USING (match_id) GROUP BY ALL
    """).fetchall()
    fetched = {day for (day,) in con.sql("SELECT DISTINCT day FROM fetches").fetchall()}
    found, day, known = {}, min(first for _, first, _ in spans), 0
    while day <= max(last for *_, last in spans):
        if known != (known := sum(other <= day for other in fetched)):
            con.execute(f"CREATE OR REPLACE VIEW match_log AS SELECT * EXCLUDE (day) FROM fetches WHERE day <= DATE '{day}'")
            now = {}
            for league, team, points in con.sql(f"SELECT league_id, team, points FROM ({fantasy_sql.LEAGUE_STANDINGS_SQL})").fetchall():
                now.setdefault(league, {}).setdefault(points, set()).add(team)
        for league, first, last in spans:
            if first <= day <= last and league in now:
                found[league, day] = sorted(now[league][max(now[league])], key=str.encode)
        day += step * DAY
    return found


@pytest.mark.parametrize("name, step", [("sf0.001", 3), ("odd", 40)])
def test_equals_standings_of_every_day(spark, data_root, name, step):
    folder = os.path.join(data_root, name)
    rows = jobs.league_leads(spark, folder).collect()
    leagues = sorted({row.league_id for row in rows})[:: step // 2]
    stretches = [row for row in rows if row.league_id in leagues]
    by_day = {(row.league_id, row.since + i * DAY): row.leaders for row in stretches for i in range(row.days)}
    assert sum(row.days for row in stretches) == len(by_day)
    expected = leaders_by_day(folder, leagues, step)
    assert expected == {key: by_day.get(key) for key in expected}
    last_days = {league: max(day for other, day in expected if other == league) for league, _ in expected}
    assert all(day < last_days[league] + step * DAY for league, day in by_day)
    last = {}
    for row in sorted(stretches, key=lambda row: (row.league_id, row.since)):
        assert last.get(row.league_id) != row.leaders
        last[row.league_id] = row.leaders


def test_a_correction_counts_from_its_own_day(spark):
    """Made-up matches: Ada beats Bo, two days later the result is turned around, then the match leaves the season."""
    at = dt.datetime(2024, 1, 1, 23, 59)
    fetches = [(at, 2, 0, 1), (at + 2 * DAY, 0, 2, 1), (at + 5 * DAY, 0, 2, 9)]
    log = spark.createDataFrame(
        [(1, event, at, time, (1, "Ada"), (2, "Bo"), a, b, ("S1 Code S Ro16",)) for time, a, b, event in fetches], schemas.MATCH_LOG
    )
    slots = spark.createDataFrame([(1, 1, "Red", "ada"), (1, 1, "Blue", "bo"), (2, 2, "Idle", "ada")], "league_id long, season_id long, team string, player string")
    season = spark.createDataFrame([(1, 1, "S")], schemas.SEASON_EVENTS)
    rows = leads.league_leads(log, slots, season).orderBy("since").collect()
    day = at.date()
    assert [tuple(row) for row in rows] == [
        (1, day, 2, ["Red"]), (1, day + 2 * DAY, 3, ["Blue"]), (1, day + 5 * DAY, 1, ["Blue", "Red"])
    ]
    assert leads.league_leads(log.limit(0), slots, season).count() == 0


def test_leagues_of_a_block_share_the_changes_of_a_player(spark, monkeypatch):
    """Forty leagues with the same two players in one season get each player's changes once a block."""
    monkeypatch.setattr(leads, "BLOCK_LEAGUES", 20)
    slots = spark.range(40).selectExpr("id AS league_id", "1L AS season_id", "inline(array(('Red', 'ada'), ('Blue', 'bo'))) AS (team, player)")
    days = [dt.date(2024, 1, 1) + i * DAY for i in range(30)]
    changes = spark.createDataFrame([(1, name, day, 1) for name in ("ada", "bo") for day in days], "season_id long, player string, day date, change long")
    sent = leads.changes_by_block(leads.in_blocks(slots), changes).collect()
    assert sorted((row.block, row.player) for row in sent) == [(0, "ada"), (0, "bo"), (1, "ada"), (1, "bo")]
    assert all(len(row.days) == len(row.changes) == 30 for row in sent)
