SELECT DISTINCT ON (match_id) * FROM {{fixture_records}}
WHERE match_status = 'FT' AND home_goals >= 0 AND away_goals >= 0
ORDER BY snapshot_date DESC, record_id DESC
