"""Reference SQL (DuckDB dialect) for the match jobs, used by the tests as an
independent statement of each result.  Tables are visible as views under their names."""

CURRENT_MATCHES_SQL = """
SELECT match_id, event_id, played_at, fetched_at,
       pla.id AS id_a, pla.tag AS tag_a, plb.id AS id_b, plb.tag AS tag_b,
       sca, scb, eventobj.fullname AS fullname
FROM match_log
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
"""

# Round rules as a CTE over any relation with a column ``fullname``.
STAGE_CLASSIFICATION_SQL = """
SELECT *,
  (fullname LIKE '%Code S%' OR fullname LIKE '%Code A%' OR fullname LIKE '%Main Event%') AS scoring,
  (fullname LIKE '%Super Tournament%') AS super,
  CASE
    WHEN fullname LIKE '%Code S Playoffs%'
      THEN list_extract(string_split(split_part(fullname, 'Code S ', 2), ' '), -1)
    WHEN fullname LIKE '%Code S Group Stage%' THEN 'Ro16'
    WHEN fullname LIKE '%Code S%'
      THEN list_extract(string_split(split_part(fullname, 'Code S ', 2), ' '), 1)
    WHEN fullname LIKE '%Super Tournament%'
      THEN list_extract(string_split(split_part(fullname, 'Main Event ', 2), ' '), 1)
    WHEN fullname LIKE '%Code A%' THEN 'Ro24'
  END AS round
"""

ROUND_VALUE_SQL = """
CAST(CASE round WHEN 'Ro24' THEN 5 WHEN 'Ro16' THEN 10 WHEN 'Ro8' THEN 15
                WHEN 'Ro4' THEN 20 WHEN 'Final' THEN 25 END
     - CASE WHEN super THEN 5 ELSE 0 END AS BIGINT)
"""

STAGE_ROUNDS_SQL = f"""
WITH names AS (SELECT DISTINCT eventobj.fullname AS fullname FROM match_log),
classified AS ({STAGE_CLASSIFICATION_SQL} FROM names),
valued AS (SELECT *, {ROUND_VALUE_SQL} AS round_value FROM classified)
SELECT fullname, scoring, super, round, round_value,
       (NOT scoring OR round_value IS NOT NULL) AS valid
FROM valued
"""

# Current matches in scoring stages, with round, value and quarantine reason.
CLASSIFIED_MATCHES_CTE = f"""
current AS ({CURRENT_MATCHES_SQL}),
classified0 AS ({STAGE_CLASSIFICATION_SQL} FROM current),
classified AS (
  SELECT *, {ROUND_VALUE_SQL} AS round_value FROM classified0 WHERE scoring
),
checked AS (
  SELECT *,
    CASE WHEN round_value IS NULL THEN 'unknown_round'
         WHEN sca IS NULL OR scb IS NULL THEN 'missing_score'
         WHEN sca + scb = 0 THEN 'zero_score'
         WHEN tag_a IS NULL OR tag_b IS NULL THEN 'missing_tag' END AS reason
  FROM classified
)
"""

MATCH_QUARANTINE_SQL = f"""
WITH {CLASSIFIED_MATCHES_CTE}
SELECT match_id, event_id, fullname, sca, scb, tag_a, tag_b, reason
FROM checked WHERE reason IS NOT NULL
"""

PLAYER_MATCHES_CTE = f"""
{CLASSIFIED_MATCHES_CTE},
valid AS (SELECT * FROM checked WHERE reason IS NULL),
player_matches AS (
  SELECT event_id, match_id, 'A' AS side, lower(tag_a) AS player, sca AS won, scb AS lost,
         CAST(CASE WHEN sca > scb THEN 1 ELSE 0 END AS BIGINT) AS winloss,
         round, round_value AS round_points
  FROM valid
  UNION ALL
  SELECT event_id, match_id, 'B', lower(tag_b), scb, sca,
         CAST(CASE WHEN sca > scb THEN 0 ELSE 1 END AS BIGINT), round, round_value
  FROM valid
)
"""

PLAYER_MATCHES_SQL = f"WITH {PLAYER_MATCHES_CTE} SELECT * FROM player_matches"

RECENT_MATCHES_TOPK_SQL = f"""
WITH current AS ({CURRENT_MATCHES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY played_at DESC NULLS LAST, match_id DESC) AS recency
  FROM current
)
SELECT event_id, match_id, CAST(recency AS BIGINT) AS recency, played_at, fullname,
       tag_a, tag_b, sca, scb
FROM ranked WHERE recency <= 200
"""

STAGE_ROUND_AUDIT_SQL = f"""
WITH {CLASSIFIED_MATCHES_CTE}
SELECT event_id, fullname, round, count(*) AS matches FROM checked WHERE round_value IS NULL GROUP BY ALL
"""
