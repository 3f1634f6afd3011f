SELECT * FROM raw_matches
WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND match_date IS NOT NULL
  AND home_goals >= 0 AND away_goals >= 0
