"""Reference SQL (DuckDB dialect) for the sheet jobs, used by the tests.

Blocks are found with correlated look-ups instead of window frames, as an independent
statement of the same parsing rules."""

SHEET_ROWS_CTE = """
sheet_rows_u AS (SELECT DISTINCT * FROM sheet_rows),
typed AS (
  SELECT contest_id, round, row_no, cells,
         list_transform(cells, lambda c: nullif(c, '')) AS marks
  FROM sheet_rows_u
),
kinds AS (
  SELECT *, marks[1] AS label,
    CASE WHEN row_no = 0 THEN 'header'
         WHEN marks[1] IS NOT NULL AND marks[1] = 'score' THEN 'score'
         WHEN marks[1] IS NOT NULL AND marks[2] IS NULL THEN 'block'
         WHEN marks[1] IS NOT NULL THEN 'player'
         ELSE 'other' END AS kind
  FROM typed
),
blocks AS (SELECT contest_id, round, row_no AS block_row, label AS match FROM kinds WHERE kind = 'block'),
placed AS (
  SELECT k.*,
    (SELECT max(b.block_row) FROM blocks b
      WHERE b.contest_id = k.contest_id AND b.round = k.round AND b.block_row <= k.row_no) AS block_row
  FROM kinds k
),
headers AS (SELECT contest_id, round, marks AS header FROM kinds WHERE kind = 'header'),
score_rows AS (
  SELECT p.contest_id, p.round, p.block_row, p.marks AS score
  FROM placed p
  WHERE p.kind = 'score' AND p.block_row IS NOT NULL
    AND p.row_no = (SELECT min(q.row_no) FROM placed q
                     WHERE q.kind = 'score' AND q.contest_id = p.contest_id
                       AND q.round = p.round AND q.block_row = p.block_row)
)
"""

SHEET_PICKS_CTE = f"""
{SHEET_ROWS_CTE},
player_cells AS (
  SELECT p.contest_id, p.round, b.match, p.row_no, i - 1 AS position, p.label AS player,
         h.header[i] AS name, s.score[i] AS score_cell, p.marks[i] AS mark
  FROM placed p
  JOIN blocks b ON b.contest_id = p.contest_id AND b.round = p.round AND b.block_row = p.block_row
  LEFT JOIN headers h ON h.contest_id = p.contest_id AND h.round = p.round
  LEFT JOIN score_rows s ON s.contest_id = p.contest_id AND s.round = p.round
                        AND s.block_row = p.block_row,
  range(3, len(p.marks) + 1) r(i)
  WHERE p.kind = 'player'
),
sheet_picks AS (
  SELECT contest_id, round, match, row_no, CAST(position AS BIGINT) AS position, player,
         lower(name) AS predictor,
         CASE WHEN regexp_full_match(score_cell, '[0-9]+-[0-9]+')
              THEN TRY_CAST(split_part(score_cell, '-', 1) AS BIGINT) END AS won,
         CASE WHEN regexp_full_match(score_cell, '[0-9]+-[0-9]+')
              THEN TRY_CAST(split_part(score_cell, '-', 2) AS BIGINT) END AS lost
  FROM player_cells
  WHERE mark IS NOT NULL AND name IS NOT NULL
)
"""

SHEET_PICKS_SQL = f"WITH {SHEET_PICKS_CTE} SELECT * FROM sheet_picks"

SHEET_PREDICTORS_CTE = """
sheet_predictors AS (
  SELECT contest_id, round, CAST(i - 1 AS BIGINT) AS position, lower(cells[i]) AS predictor
  FROM (SELECT DISTINCT * FROM sheet_rows) s, range(3, len(cells) + 1) r(i)
  WHERE row_no = 0 AND cells[i] <> ''
)
"""

SHEET_PREDICTORS_SQL = f"WITH {SHEET_PREDICTORS_CTE} SELECT * FROM sheet_predictors"

SHEET_QUARANTINE_SQL = f"""
WITH {SHEET_ROWS_CTE}
SELECT contest_id, round, row_no, CAST(NULL AS BIGINT) AS position, label AS cell,
       'player_before_block' AS reason
FROM placed WHERE kind = 'player' AND block_row IS NULL
UNION ALL
SELECT contest_id, round, row_no, CAST(i - 1 AS BIGINT), marks[i], 'bad_score'
FROM placed, range(3, len(marks) + 1) r(i)
WHERE kind = 'score' AND marks[i] IS NOT NULL
  AND NOT regexp_full_match(marks[i], '[0-9]+-[0-9]+')
"""

SHEET_RANGE_OVERFLOW_SQL = """
WITH s AS (SELECT DISTINCT * FROM sheet_rows),
widths AS (
  SELECT contest_id,
         ascii(upper(split_part(sheet_range, ':', 2))) - ascii(upper(split_part(sheet_range, ':', 1))) + 1 AS w
  FROM contests
),
header_last AS (
  SELECT contest_id, round, max(i) - 1 AS last_pos
  FROM s, range(1, len(cells) + 1) r(i)
  WHERE row_no = 0 AND cells[i] <> ''
  GROUP BY contest_id, round
)
SELECT s.contest_id, s.round, s.row_no, CAST(i - 1 AS BIGINT) AS position, s.cells[i] AS cell
FROM s JOIN widths USING (contest_id)
LEFT JOIN header_last h ON h.contest_id = s.contest_id AND h.round = s.round,
range(1, len(s.cells) + 1) r(i)
WHERE s.cells[i] <> '' AND (i - 1 >= w OR (h.last_pos IS NOT NULL AND i - 1 > h.last_pos))
"""

CONTEST_PARTICIPATION_SQL = f"""
WITH {SHEET_PICKS_CTE}, {SHEET_PREDICTORS_CTE}
SELECT c.contest_id, c.event_id,
  CAST((SELECT count(DISTINCT round) FROM sheet_rows s
         WHERE s.contest_id = c.contest_id AND s.row_no > 0) AS BIGINT) AS tabs,
  CAST((SELECT count(DISTINCT predictor) FROM sheet_predictors p
         WHERE p.contest_id = c.contest_id) AS BIGINT) AS predictors,
  CAST((SELECT count(*) FROM sheet_picks k WHERE k.contest_id = c.contest_id) AS BIGINT) AS picks,
  c.title LIKE '% (copy)' AS copy
FROM contests c
"""
