"""Reference SQL (DuckDB dialect) for the fantasy jobs, used by the tests."""

from scorekeep.plans.matches_sql import PLAYER_MATCHES_CTE

PLAYER_EVENT_POINTS_CTE = f"""
{PLAYER_MATCHES_CTE},
deepest AS (
  SELECT event_id, player, max(round_points) AS deepest,
         sum(won) AS won_games, sum(lost) AS lost_games
  FROM player_matches GROUP BY event_id, player
),
deep_rate AS (
  SELECT pm.event_id, pm.player, avg(pm.winloss) AS win_rate
  FROM player_matches pm JOIN deepest d
    ON pm.event_id = d.event_id AND pm.player = d.player AND pm.round_points = d.deepest
  GROUP BY pm.event_id, pm.player
),
points AS (
  SELECT d.event_id, d.player,
         CAST(d.deepest + CASE WHEN r.win_rate > 0.5 THEN 5 ELSE 0 END AS BIGINT) AS round_points,
         CAST(d.won_games AS BIGINT) AS won_games, CAST(d.lost_games AS BIGINT) AS lost_games
  FROM deepest d JOIN deep_rate r ON d.event_id = r.event_id AND d.player = r.player
),
player_event_points AS (
  SELECT *, round_points + won_games - lost_games AS points FROM points
)
"""

PLAYER_EVENT_POINTS_SQL = f"WITH {PLAYER_EVENT_POINTS_CTE} SELECT * FROM player_event_points"

ROSTER_SLOTS_CTE = """
lines AS (
  SELECT league_id, season_id, line_no, line,
         row_number() OVER (PARTITION BY league_id ORDER BY line_no) AS n
  FROM (SELECT DISTINCT * FROM roster_lines) WHERE line <> ''
),
headers AS (SELECT league_id, string_split(line, ', ') AS teams FROM lines WHERE n = 1),
cells AS (
  SELECT l.league_id, l.season_id, l.n - 1 AS slot, h.teams,
         string_split(l.line, ', ') AS parts
  FROM lines l JOIN headers h USING (league_id) WHERE l.n > 1
),
roster_slots AS (
  SELECT league_id, season_id, CAST(slot AS BIGINT) AS slot, teams[i] AS team, parts[i] AS player
  FROM cells, range(1, len(parts) + 1) r(i)
  WHERE i <= len(teams) AND parts[i] <> ''
)
"""

ROSTER_SLOTS_SQL = f"WITH {ROSTER_SLOTS_CTE} SELECT * FROM roster_slots"

SEASON_POINTS_CTE = """
season_points AS (
  SELECT se.season_id, p.player,
         CAST(sum(p.round_points) AS BIGINT) AS round_points,
         CAST(sum(p.won_games) AS BIGINT) AS won_games,
         CAST(sum(p.lost_games) AS BIGINT) AS lost_games,
         CAST(sum(p.points) AS BIGINT) AS points
  FROM player_event_points p
  JOIN (SELECT DISTINCT season_id, event_id FROM season_events) se USING (event_id)
  GROUP BY se.season_id, p.player
)
"""

LEAGUE_STANDINGS_CTE = f"""
{PLAYER_EVENT_POINTS_CTE},
{ROSTER_SLOTS_CTE},
{SEASON_POINTS_CTE},
team_points AS (
  SELECT s.league_id, s.team, CAST(coalesce(sum(sp.points), 0) AS BIGINT) AS points
  FROM roster_slots s LEFT JOIN season_points sp
    ON sp.season_id = s.season_id AND sp.player = s.player
  GROUP BY s.league_id, s.team
),
league_standings AS (
  SELECT t.league_id, t.team, t.points,
         CAST(floor((2 * (SELECT count(*) FROM team_points o
                           WHERE o.league_id = t.league_id AND o.points > t.points)
                     + (SELECT count(*) FROM team_points o
                        WHERE o.league_id = t.league_id AND o.points = t.points) + 1) / 2)
              AS BIGINT) AS rank
  FROM team_points t
)
"""

LEAGUE_STANDINGS_SQL = f"WITH {LEAGUE_STANDINGS_CTE} SELECT * FROM league_standings"

LEAGUE_MEMBERS_CTE = """
members AS (
  SELECT league_id, season_id, team, player, count(*) AS listed
  FROM roster_slots GROUP BY league_id, season_id, team, player
),
leagues AS (SELECT DISTINCT league_id, season_id FROM roster_slots),
pairs AS (SELECT DISTINCT season_id, event_id FROM season_events)
"""

LEAGUE_RESULTS_SQL = f"""
WITH {LEAGUE_STANDINGS_CTE}, {LEAGUE_MEMBERS_CTE},
on_team AS (
  SELECT m.league_id, m.player, m.team,
         CAST(coalesce(sp.round_points, 0) * m.listed AS BIGINT) AS round_points,
         CAST(coalesce(sp.won_games, 0) * m.listed AS BIGINT) AS won_games,
         CAST(coalesce(sp.lost_games, 0) * m.listed AS BIGINT) AS lost_games,
         CAST(coalesce(sp.points, 0) * m.listed AS BIGINT) AS points
  FROM members m LEFT JOIN season_points sp ON sp.season_id = m.season_id AND sp.player = m.player
),
no_team AS (
  SELECT l.league_id, sp.player, 'no team' AS team, sp.round_points, sp.won_games,
         sp.lost_games, sp.points
  FROM leagues l JOIN season_points sp ON sp.season_id = l.season_id
  WHERE NOT EXISTS (SELECT 1 FROM roster_slots s WHERE s.league_id = l.league_id AND s.player = sp.player)
),
all_rows AS (SELECT * FROM on_team UNION ALL SELECT * FROM no_team)
SELECT r.*, CAST(row_number() OVER (PARTITION BY r.league_id
        ORDER BY st.rank ASC NULLS LAST, r.points DESC, r.player, r.team) AS BIGINT) AS position
FROM all_rows r LEFT JOIN league_standings st ON st.league_id = r.league_id AND st.team = r.team
"""

LEAGUE_EVENT_ROWS_CTE = f"""
{PLAYER_EVENT_POINTS_CTE}, {ROSTER_SLOTS_CTE}, {LEAGUE_MEMBERS_CTE},
league_event_on_team AS (
  SELECT m.league_id, pr.event_id, m.player, m.team,
         CAST(coalesce(p.round_points, 0) * m.listed AS BIGINT) AS round_points,
         CAST(coalesce(p.won_games, 0) * m.listed AS BIGINT) AS won_games,
         CAST(coalesce(p.lost_games, 0) * m.listed AS BIGINT) AS lost_games,
         CAST(coalesce(p.points, 0) * m.listed AS BIGINT) AS points
  FROM members m JOIN pairs pr ON pr.season_id = m.season_id
  LEFT JOIN player_event_points p ON p.event_id = pr.event_id AND p.player = m.player
),
league_event_no_team AS (
  SELECT l.league_id, pr.event_id, p.player, 'no team' AS team,
         p.round_points, p.won_games, p.lost_games, p.points
  FROM leagues l JOIN pairs pr ON pr.season_id = l.season_id
  JOIN player_event_points p ON p.event_id = pr.event_id
  WHERE NOT EXISTS (SELECT 1 FROM roster_slots s WHERE s.league_id = l.league_id AND s.player = p.player)
),
league_event_team_points AS (
  SELECT league_id, event_id, team, CAST(sum(points) AS BIGINT) AS points
  FROM league_event_on_team GROUP BY league_id, event_id, team
)
"""

LEAGUE_EVENT_RESULTS_SQL = f"""
WITH {LEAGUE_EVENT_ROWS_CTE}
SELECT * FROM league_event_on_team UNION ALL SELECT * FROM league_event_no_team
"""

LEAGUE_EVENT_TEAM_POINTS_SQL = f"WITH {LEAGUE_EVENT_ROWS_CTE} SELECT * FROM league_event_team_points"

STANDINGS_HISTORY_SQL = f"""
WITH {LEAGUE_EVENT_ROWS_CTE},
event_first AS (SELECT event_id, min(played_at) AS fp FROM current GROUP BY event_id),
ordered AS (
  SELECT pr.season_id, pr.event_id,
         row_number() OVER (PARTITION BY pr.season_id ORDER BY ef.fp ASC NULLS LAST, pr.event_id) AS event_no
  FROM pairs pr LEFT JOIN event_first ef USING (event_id)
),
teams AS (SELECT DISTINCT league_id, season_id, team FROM roster_slots),
cum AS (
  SELECT t.league_id, o.event_no, o.event_id, t.team,
    CAST((SELECT coalesce(sum(l.points), 0) FROM league_event_team_points l
           JOIN ordered o2 ON o2.event_id = l.event_id AND o2.season_id = t.season_id
          WHERE l.league_id = t.league_id AND l.team = t.team AND o2.event_no <= o.event_no)
         AS BIGINT) AS points
  FROM teams t JOIN ordered o ON o.season_id = t.season_id
)
SELECT c.league_id, CAST(c.event_no AS BIGINT) AS event_no, c.event_id, c.team, c.points,
  CAST(floor((2 * (SELECT count(*) FROM cum o WHERE o.league_id = c.league_id
                     AND o.event_no = c.event_no AND o.points > c.points)
              + (SELECT count(*) FROM cum o WHERE o.league_id = c.league_id
                   AND o.event_no = c.event_no AND o.points = c.points) + 1) / 2) AS BIGINT) AS rank
FROM cum c
"""

STANDINGS_WITH_LOGOS_SQL = f"""
WITH {LEAGUE_STANDINGS_CTE}
SELECT s.*, l.logo FROM league_standings s LEFT JOIN team_logos l ON l.team = s.team
"""

IDLE_ROSTER_PLAYERS_SQL = f"""
WITH {PLAYER_EVENT_POINTS_CTE}, {ROSTER_SLOTS_CTE}
SELECT DISTINCT s.league_id, s.team, s.player
FROM roster_slots s
WHERE NOT EXISTS (
  SELECT 1 FROM player_event_points p JOIN season_events se ON se.event_id = p.event_id
  WHERE se.season_id = s.season_id AND p.player = s.player)
"""

PLAYER_OWNERSHIP_SQL = f"""
WITH {LEAGUE_STANDINGS_CTE}
SELECT s.season_id, s.player, CAST(count(DISTINCT s.league_id) AS BIGINT) AS leagues,
       CAST(coalesce(max(sp.points), 0) AS BIGINT) AS points
FROM roster_slots s LEFT JOIN season_points sp ON sp.season_id = s.season_id AND sp.player = s.player
GROUP BY s.season_id, s.player
"""

ROSTER_ANOMALIES_SQL = f"""
WITH {ROSTER_SLOTS_CTE},
slot_lines AS (
  SELECT l.league_id, h.teams, string_split(l.line, ', ') AS parts
  FROM lines l JOIN headers h USING (league_id) WHERE l.n > 1
),
shape AS (
  SELECT league_id, count(*) AS slots,
         sum(len(list_filter(parts[1:len(teams)], lambda c: c = ''))
             + greatest(len(teams) - len(parts), 0)) AS empty_cells
  FROM slot_lines GROUP BY league_id
),
multi AS (
  SELECT league_id, count(*) AS multi_team_players FROM (
    SELECT league_id, player FROM roster_slots GROUP BY league_id, player
    HAVING count(DISTINCT team) >= 2) GROUP BY league_id
),
caps AS (
  SELECT league_id, count(*) AS capitalised FROM roster_slots WHERE player <> lower(player)
  GROUP BY league_id
),
all_leagues AS (SELECT DISTINCT league_id FROM roster_lines)
SELECT a.league_id,
  CAST(coalesce(len(h.teams), 0) AS BIGINT) AS teams,
  CAST(coalesce(sh.slots, 0) AS BIGINT) AS slots,
  CAST(coalesce(sh.empty_cells, 0) AS BIGINT) AS empty_cells,
  CAST(coalesce(c.capitalised, 0) AS BIGINT) AS capitalised,
  CAST(coalesce(m.multi_team_players, 0) AS BIGINT) AS multi_team_players,
  coalesce(sh.empty_cells, 0) = 0 AND coalesce(c.capitalised, 0) = 0
    AND coalesce(m.multi_team_players, 0) = 0 AS ok
FROM all_leagues a LEFT JOIN headers h USING (league_id) LEFT JOIN shape sh USING (league_id)
LEFT JOIN caps c USING (league_id) LEFT JOIN multi m USING (league_id)
"""

FIRST_STANDINGS_SQL = LEAGUE_STANDINGS_SQL.replace("ORDER BY fetched_at DESC", "ORDER BY fetched_at")

STANDINGS_CORRECTIONS_SQL = f"""
SELECT league_id, team, f.points AS first_points, f.rank AS first_rank, l.points, l.rank
FROM ({LEAGUE_STANDINGS_SQL}) l JOIN ({FIRST_STANDINGS_SQL}) f USING (league_id, team)
"""

DRAFT_GUIDE_SQL = f"""
WITH {PLAYER_EVENT_POINTS_CTE},
spans AS (SELECT event_id, min(played_at) AS started, max(played_at) AS ended FROM current GROUP BY event_id),
seasons AS (
  SELECT season_id, min(started) AS started FROM season_events JOIN spans USING (event_id)
  GROUP BY season_id HAVING min(started) IS NOT NULL
),
asked AS (SELECT DISTINCT season_id, player FROM season_events JOIN player_event_points USING (event_id)),
known AS (SELECT player, points, ended FROM player_event_points JOIN spans USING (event_id))
SELECT season_id, a.player, count(k.points) AS events, avg(k.points) AS mean_points
FROM asked a JOIN seasons s USING (season_id)
LEFT JOIN known k ON k.player = a.player AND k.ended < s.started
GROUP BY season_id, a.player
"""

# Points as if everyone who shares a tag had a name of their own.
POINTS_BY_ID_SQL = "WITH " + PLAYER_EVENT_POINTS_CTE.replace(
    "lower(tag_a) AS player", "{'tag': lower(tag_a), 'id': id_a} AS player"
).replace("'B', lower(tag_b)", "'B', {'tag': lower(tag_b), 'id': id_b}") + """
SELECT event_id, player.tag AS player, player.id AS player_id, points,
       (SELECT count(*) FROM player_matches m WHERE m.event_id = p.event_id AND m.player IS NOT DISTINCT FROM p.player) AS series
FROM player_event_points p
"""

SHARED_TAG_POINTS_SQL = f"""
WITH {PLAYER_EVENT_POINTS_CTE}, {ROSTER_SLOTS_CTE},
own AS (SELECT *, count(*) OVER (PARTITION BY event_id, player) AS ids FROM ({POINTS_BY_ID_SQL}))
SELECT event_id, player, o.player_id, o.series, o.points, p.points AS shared_points,
       (SELECT count(DISTINCT r.league_id) FROM roster_slots r JOIN season_events s USING (season_id)
        WHERE s.event_id = o.event_id AND r.player = o.player) AS leagues
FROM own o JOIN player_event_points p USING (event_id, player) WHERE ids > 1
"""
