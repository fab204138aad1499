"""Reference SQL (DuckDB dialect) for the pick'em scoring jobs, used by the tests."""

from scorekeep.plans.matches_sql import PLAYER_MATCHES_CTE
from scorekeep.plans.sheets_sql import SHEET_PICKS_CTE, SHEET_PREDICTORS_CTE

SURVIVORS_CTE = """
group_survivors AS (
  SELECT event_id, round, player, CAST(count(*) AS BIGINT) AS played,
         CAST(count(*) FILTER (WHERE won < lost) AS BIGINT) AS losses
  FROM player_matches WHERE round IN ('Ro24', 'Ro16')
  GROUP BY event_id, round, player
  HAVING count(*) FILTER (WHERE won < lost) < 2
)
"""

PLAYOFF_RESULTS_CTE = """
playoff_results AS (
  SELECT event_id, round, player, won, lost, CAST(count(*) AS BIGINT) AS rows
  FROM player_matches WHERE round IN ('Ro8', 'Ro4', 'Final') AND won >= lost
  GROUP BY event_id, round, player, won, lost
)
"""

GROUP_SURVIVORS_SQL = f"WITH {PLAYER_MATCHES_CTE}, {SURVIVORS_CTE} SELECT * FROM group_survivors"

PLAYOFF_RESULTS_SQL = f"WITH {PLAYER_MATCHES_CTE}, {PLAYOFF_RESULTS_CTE} SELECT * FROM playoff_results"

ROUND_SCORES_CTE = f"""
{PLAYER_MATCHES_CTE}, {SURVIVORS_CTE}, {PLAYOFF_RESULTS_CTE}, {SHEET_PICKS_CTE},
picks_e AS (SELECT p.*, c.event_id FROM sheet_picks p JOIN contests c USING (contest_id)),
group_blocks AS (
  SELECT p.contest_id, p.round, p.predictor, p.match,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM group_survivors s
            WHERE s.event_id = p.event_id AND s.round = p.round AND s.player = p.player)) AS h
  FROM picks_e p WHERE p.round IN ('Ro24', 'Ro16')
  GROUP BY p.contest_id, p.round, p.predictor, p.match
),
group_round_scores AS (
  SELECT contest_id, round, predictor,
         CAST(sum(CASE WHEN h = 2 THEN 3 ELSE h END) AS BIGINT) AS score
  FROM group_blocks GROUP BY contest_id, round, predictor
),
playoff_picks AS (
  SELECT p.*,
    EXISTS (SELECT 1 FROM playoff_results r WHERE r.event_id = p.event_id
             AND r.round = p.round AND r.player = p.player) AS winner_ok,
    EXISTS (SELECT 1 FROM playoff_results r WHERE r.event_id = p.event_id
             AND r.round = p.round AND r.player = p.player
             AND r.won = p.won AND r.lost = p.lost) AS score_ok
  FROM picks_e p WHERE p.round IN ('Ro8', 'Ro4', 'Final')
),
playoff_round_scores AS (
  SELECT contest_id, round, predictor,
         CAST(sum(2 * CAST(winner_ok AS INT) + CAST(score_ok AS INT)) AS BIGINT) AS score
  FROM playoff_picks GROUP BY contest_id, round, predictor
),
round_scores AS (
  SELECT * FROM group_round_scores UNION ALL SELECT * FROM playoff_round_scores
)
"""

GROUP_ROUND_SCORES_SQL = f"WITH {ROUND_SCORES_CTE} SELECT * FROM group_round_scores"

PLAYOFF_ROUND_SCORES_SQL = f"WITH {ROUND_SCORES_CTE} SELECT * FROM playoff_round_scores"

SCORE_PICK_ACCURACY_SQL = f"""
WITH {ROUND_SCORES_CTE}
SELECT contest_id, round, CAST(count(*) AS BIGINT) AS picks,
       CAST(count(*) FILTER (WHERE won IS NOT NULL AND lost IS NOT NULL) AS BIGINT) AS with_score,
       CAST(count(*) FILTER (WHERE winner_ok) AS BIGINT) AS winners,
       CAST(count(*) FILTER (WHERE score_ok) AS BIGINT) AS exact
FROM playoff_picks GROUP BY contest_id, round
"""

CONTEST_LEADERBOARDS_SQL = f"""
WITH {ROUND_SCORES_CTE},
totals AS (
  SELECT contest_id, predictor, CAST(sum(score) AS BIGINT) AS score
  FROM round_scores GROUP BY contest_id, predictor
)
SELECT t.contest_id, t.predictor, t.score,
       CAST(1 + (SELECT count(*) FROM totals o
                  WHERE o.contest_id = t.contest_id AND o.score > t.score) AS BIGINT) AS place
FROM totals t
"""

PREDICTOR_ROUND_TABLE_SQL = f"""
WITH {ROUND_SCORES_CTE}
SELECT contest_id, predictor,
  CAST(max(score) FILTER (WHERE round = 'Ro24') AS BIGINT) AS ro24,
  CAST(max(score) FILTER (WHERE round = 'Ro16') AS BIGINT) AS ro16,
  CAST(max(score) FILTER (WHERE round = 'Ro8') AS BIGINT) AS ro8,
  CAST(max(score) FILTER (WHERE round = 'Ro4') AS BIGINT) AS ro4,
  CAST(max(score) FILTER (WHERE round = 'Final') AS BIGINT) AS final,
  CAST(sum(score) AS BIGINT) AS total
FROM round_scores GROUP BY contest_id, predictor
"""

PICK_CONSENSUS_SQL = f"""
WITH {SHEET_PICKS_CTE}, {SHEET_PREDICTORS_CTE},
per_tab AS (
  SELECT contest_id, round, count(DISTINCT predictor) AS predictors
  FROM sheet_predictors GROUP BY contest_id, round
)
SELECT p.contest_id, p.round, p.match, p.player,
       CAST(count(DISTINCT p.predictor) AS BIGINT) AS pickers,
       CAST(coalesce(max(t.predictors), 0) AS BIGINT) AS predictors,
       CAST(count(DISTINCT p.predictor) AS DOUBLE) / max(t.predictors) AS share
FROM sheet_picks p LEFT JOIN per_tab t USING (contest_id, round)
GROUP BY p.contest_id, p.round, p.match, p.player
"""

PREDICTOR_HISTORY_SQL = f"""
WITH titles AS (
  SELECT contest_id, created_at,
         split_part(split_part(regexp_replace(title, '^[0-9]{{4}} ', ''), ' Season ', 1), ' Super Tournament ', 1) AS series
  FROM contests
)
SELECT series, predictor, contest_id, score, place,
       row_number() OVER (PARTITION BY series, predictor ORDER BY created_at, contest_id) AS contest_no,
       count(*) OVER (PARTITION BY series, predictor) AS contests,
       CAST(sum(score) OVER (PARTITION BY series, predictor) AS BIGINT) AS total_score
FROM ({CONTEST_LEADERBOARDS_SQL}) JOIN titles USING (contest_id)
"""

MAJORITY_PICKS_SQL = f"""
SELECT contest_id, round, match, player,
       (SELECT {{'won': q.won, 'lost': q.lost}} FROM sheet_picks q
        WHERE q.contest_id = c.contest_id AND q.round = c.round AND q.match = c.match AND q.player = c.player
          AND q.won IS NOT NULL AND q.lost IS NOT NULL
        GROUP BY q.won, q.lost
        HAVING 2 * count(*) > (SELECT count(*) FROM sheet_picks a WHERE a.contest_id = c.contest_id
                                 AND a.round = c.round AND a.match = c.match AND a.player = c.player)) AS series
FROM ({PICK_CONSENSUS_SQL}) c
WHERE share > 0.5 AND round IN ('Ro24', 'Ro16', 'Ro8', 'Ro4', 'Final')
"""

# The crowd takes the place of all predictors in the scoring of rounds.
CROWD_ROUNDS_SQL = f"""
WITH {ROUND_SCORES_CTE.replace("FROM sheet_picks p JOIN", "FROM crowd_picks p JOIN").replace(
    "picks_e AS", f'''crowd_picks AS (
  SELECT contest_id, round, match, player, 'crowd' AS predictor, series.won AS won, series.lost AS lost
  FROM ({MAJORITY_PICKS_SQL})
),
picks_e AS''')}
SELECT contest_id, (SELECT count(*) FROM crowd_picks p WHERE p.contest_id = r.contest_id) AS picks,
       CAST(sum(score) AS BIGINT) AS score
FROM round_scores r GROUP BY contest_id
"""

CROWD_SCORES_SQL = f"""
SELECT b.contest_id, coalesce(max(c.picks), 0) AS picks, coalesce(max(c.score), 0) AS score,
       1 + count(*) FILTER (WHERE b.score > coalesce(c.score, 0)) AS place, count(*) AS predictors
FROM ({CONTEST_LEADERBOARDS_SQL}) b LEFT JOIN ({CROWD_ROUNDS_SQL}) c USING (contest_id)
GROUP BY b.contest_id
"""

SCORED_SHEETS_SQL = f"""
WITH {ROUND_SCORES_CTE},
earned AS (
  SELECT contest_id, round, row_no, position, 2 * CAST(winner_ok AS INT) + CAST(score_ok AS INT) AS points FROM playoff_picks
  UNION ALL
  SELECT contest_id, round, row_no, position, 1 FROM picks_e p
  WHERE EXISTS (SELECT 1 FROM group_survivors s WHERE s.event_id = p.event_id AND s.round = p.round AND s.player = p.player)
),
points AS (
  SELECT DISTINCT contest_id, round, row_no, position, CAST(coalesce(points, 0) AS VARCHAR) AS points
  FROM sheet_picks LEFT JOIN earned USING (contest_id, round, row_no, position)
  WHERE round IN ('Ro24', 'Ro16', 'Ro8', 'Ro4', 'Final')
),
by_row AS (
  SELECT contest_id, round, row_no, map_from_entries(list((position, points))) AS won_at FROM points GROUP BY ALL
)
SELECT contest_id, round, row_no,
       list_transform(cells, lambda cell, i: coalesce(won_at[i - 1], cell)) AS cells
FROM sheet_rows LEFT JOIN by_row USING (contest_id, round, row_no)
"""
