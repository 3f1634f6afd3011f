SELECT match_id, league_id, CASE
    WHEN home_team IS NULL OR away_team IS NULL OR match_date IS NULL THEN 'missing_field'
    WHEN home_goals IS NULL OR away_goals IS NULL THEN 'no_score'
    WHEN least(home_goals, away_goals) < 0 THEN 'negative_score'
    ELSE 'clean' END AS verdict
FROM raw_matches
