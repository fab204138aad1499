"""Reference SQL (DuckDB dialect) for the event, player and audit reports."""

from scorekeep.plans.fantasy_sql import PLAYER_EVENT_POINTS_CTE
from scorekeep.plans.matches_sql import PLAYER_MATCHES_CTE

EVENT_ROUND_SUMMARY_SQL = f"""
WITH {PLAYER_MATCHES_CTE}
SELECT event_id, round, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(sca + scb) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE sca = scb) AS BIGINT) AS draws,
       min(played_at) AS first_played, max(played_at) AS last_played
FROM valid GROUP BY event_id, round
"""

EVENT_CHAMPIONS_SQL = f"""
WITH {PLAYER_MATCHES_CTE},
finals AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY played_at DESC NULLS LAST, match_id DESC) AS rn
  FROM valid WHERE round = 'Final'
)
SELECT event_id, match_id,
  CASE WHEN sca > scb THEN lower(tag_a) WHEN scb > sca THEN lower(tag_b) END AS champion,
  CASE WHEN sca > scb THEN lower(tag_b) WHEN scb > sca THEN lower(tag_a) END AS runner_up,
  CASE WHEN scb > sca THEN scb || '-' || sca ELSE sca || '-' || scb END AS score
FROM finals WHERE rn = 1
"""

EVENT_PLACEMENTS_SQL = f"""
WITH {PLAYER_EVENT_POINTS_CTE}
SELECT d.event_id, d.player, min(pm.round) AS round,
       CAST(count(*) AS BIGINT) AS series,
       CAST(count(*) FILTER (WHERE pm.won > pm.lost) AS BIGINT) AS series_won,
       avg(pm.winloss) > 0.5 AS advanced
FROM player_matches pm JOIN deepest d
  ON pm.event_id = d.event_id AND pm.player = d.player AND pm.round_points = d.deepest
GROUP BY d.event_id, d.player
"""

PLAYER_CAREER_STATS_SQL = f"""
WITH {PLAYER_EVENT_POINTS_CTE},
m AS (
  SELECT player, count(DISTINCT event_id) AS events, count(*) AS series,
         sum(winloss) AS series_won, sum(won) AS games_won, sum(lost) AS games_lost
  FROM player_matches GROUP BY player
),
p AS (
  SELECT player, sum(points) AS points, max(round_points) AS best_round_points
  FROM player_event_points GROUP BY player
)
SELECT m.player, CAST(events AS BIGINT) AS events, CAST(series AS BIGINT) AS series,
       CAST(series_won AS BIGINT) AS series_won, CAST(games_won AS BIGINT) AS games_won,
       CAST(games_lost AS BIGINT) AS games_lost, CAST(points AS BIGINT) AS points,
       CAST(best_round_points AS BIGINT) AS best_round_points
FROM m JOIN p USING (player)
"""

HEAD_TO_HEAD_SQL = f"""
WITH {PLAYER_MATCHES_CTE},
sides AS (
  SELECT lower(tag_a) AS a, lower(tag_b) AS b, sca, scb FROM valid
  WHERE lower(tag_a) <> lower(tag_b)
),
ordered AS (
  SELECT CASE WHEN a < b THEN a ELSE b END AS player_1,
         CASE WHEN a < b THEN b ELSE a END AS player_2,
         CASE WHEN a < b THEN (CASE WHEN sca > scb THEN 1 ELSE 0 END)
              ELSE (CASE WHEN sca > scb THEN 0 ELSE 1 END) END AS w1,
         CASE WHEN a < b THEN sca ELSE scb END AS g1,
         CASE WHEN a < b THEN scb ELSE sca END AS g2
  FROM sides
)
SELECT player_1, player_2, CAST(count(*) AS BIGINT) AS meetings,
       CAST(sum(w1) AS BIGINT) AS wins_1, CAST(count(*) - sum(w1) AS BIGINT) AS wins_2,
       CAST(sum(g1) AS BIGINT) AS games_1, CAST(sum(g2) AS BIGINT) AS games_2
FROM ordered GROUP BY player_1, player_2
"""

PLAYED_ROWS_CTE = f"""
{PLAYER_MATCHES_CTE},
played AS (
  SELECT pm.player, v.played_at, pm.match_id, pm.side, pm.won > pm.lost AS win
  FROM player_matches pm JOIN valid v USING (match_id)
  WHERE v.played_at IS NOT NULL
)
"""

PLAYER_WIN_STREAKS_SQL = f"""
WITH {PLAYED_ROWS_CTE},
g AS (
  SELECT *, sum(CASE WHEN win THEN 0 ELSE 1 END) OVER (
      PARTITION BY player ORDER BY played_at, match_id, side ROWS UNBOUNDED PRECEDING) AS grp
  FROM played
),
runs AS (SELECT player, grp, count(*) FILTER (WHERE win) AS run FROM g GROUP BY player, grp)
SELECT player, CAST(max(run) AS BIGINT) AS longest,
       CAST(arg_max(run, grp) AS BIGINT) AS current,
       CAST((SELECT count(*) FROM played p WHERE p.player = runs.player) AS BIGINT) AS matches
FROM runs GROUP BY player
"""

PLAYER_ROLLING_FORM_SQL = f"""
WITH {PLAYED_ROWS_CTE}
SELECT match_id, side, player, played_at,
  CAST(count(*) OVER w AS BIGINT) AS n,
  CAST(avg(CAST(win AS INT)) OVER w AS DOUBLE) AS form
FROM played
WINDOW w AS (PARTITION BY player ORDER BY played_at, match_id, side
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

SCORE_CORRECTIONS_SQL = """
WITH f AS (SELECT match_id, event_id, fetched_at, sca, scb, eventobj.fullname AS fullname
           FROM match_log),
agg AS (SELECT match_id, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS ff,
               max(fetched_at) AS lf FROM f GROUP BY match_id),
firsts AS (SELECT DISTINCT ON (match_id) * FROM f ORDER BY match_id, fetched_at ASC),
lasts AS (SELECT DISTINCT ON (match_id) * FROM f ORDER BY match_id, fetched_at DESC)
SELECT a.match_id, l.event_id, CAST(a.fetches AS BIGINT) AS fetches,
       fi.sca AS first_sca, fi.scb AS first_scb, l.sca AS last_sca, l.scb AS last_scb,
       a.ff AS first_fetched_at, a.lf AS last_fetched_at
FROM agg a JOIN firsts fi USING (match_id) JOIN lasts l USING (match_id)
WHERE a.fetches >= 2 AND (fi.sca IS DISTINCT FROM l.sca OR fi.scb IS DISTINCT FROM l.scb
                          OR fi.fullname IS DISTINCT FROM l.fullname)
"""

LATE_FETCH_REPORT_SQL = """
WITH firsts AS (SELECT match_id, min(fetched_at) AS first_fetch FROM match_log GROUP BY match_id),
cur AS (
  SELECT match_id, event_id, played_at FROM match_log
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
d AS (
  SELECT c.event_id, epoch_us(f.first_fetch) - epoch_us(c.played_at) AS delay
  FROM cur c JOIN firsts f USING (match_id) WHERE c.played_at IS NOT NULL
)
SELECT event_id, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late,
       CAST(max(delay) AS DOUBLE) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY event_id
"""

TAG_VARIANTS_SQL = """
WITH sides AS (
  SELECT pla.id AS id, pla.tag AS tag FROM match_log
  UNION ALL SELECT plb.id, plb.tag FROM match_log
)
SELECT lower(tag) AS player, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(count(DISTINCT tag) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM sides WHERE tag IS NOT NULL
GROUP BY lower(tag)
HAVING count(DISTINCT id) > 1 OR count(DISTINCT tag) > 1
"""
