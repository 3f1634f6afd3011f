SELECT DISTINCT ON (match_id)
       match_id, league_id, home_team, away_team, home_goals, away_goals, match_date
FROM {{fixture_records}} ANTI JOIN raw_matches USING (match_id)
WHERE match_status = 'FT' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
ORDER BY snapshot_date, record_id
