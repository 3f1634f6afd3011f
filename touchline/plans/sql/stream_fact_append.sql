WITH matches AS (
    SELECT DISTINCT ON (match_id) * FROM {{fixture_records}} ANTI JOIN fact_keys USING (match_id)
    WHERE match_status = 'FT' AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND home_goals >= 0 AND away_goals >= 0 AND match_date IS NOT NULL
    ORDER BY landed_at, record_id
)
FROM {{facts}}
