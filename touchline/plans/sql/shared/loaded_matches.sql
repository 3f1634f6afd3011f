SELECT * FROM raw_matches
UNION ALL BY NAME
SELECT match_id, league_id, home_team, away_team, home_goals, away_goals, match_date
FROM {{inserted_matches}}
