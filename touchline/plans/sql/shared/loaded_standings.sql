WITH latest AS (
    SELECT DISTINCT ON (league_id, team_name)
           * EXCLUDE (file_id, pos, turn), TIMESTAMP '2025-07-01' AS fetched_at
    FROM {{standings_rows}} ORDER BY turn DESC, pos DESC
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM raw_standings ANTI JOIN latest USING (league_id, team_name)
