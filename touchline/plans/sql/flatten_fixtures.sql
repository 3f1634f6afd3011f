WITH files AS {{landed_files}}
SELECT file_id, pos, league_id, match_id, home_team, away_team, home_goals, away_goals, match_date
FROM {{fixture_rows}}
