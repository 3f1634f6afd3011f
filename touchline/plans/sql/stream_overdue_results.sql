WITH announced AS (
    SELECT DISTINCT ON (match_id) match_id, league_id, match_date + INTERVAL 10 DAYS AS due_at
    FROM {{fixture_records}} WHERE match_status = 'NS' AND match_date IS NOT NULL
    ORDER BY landed_at, record_id
), finished AS (
    SELECT match_id, min(landed_at) AS result_at FROM {{fixture_records}}
    WHERE match_status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
    GROUP BY match_id
)
FROM announced LEFT JOIN finished USING (match_id)
WHERE due_at < (SELECT max(landed_at) FROM fixture_feed)
  AND (result_at IS NULL OR result_at > due_at)
