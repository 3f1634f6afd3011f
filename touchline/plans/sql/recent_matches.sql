SELECT match_id, league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY match_date DESC NULLS FIRST, match_id)::INTEGER AS pos,
       strftime(match_date, '%Y-%m-%d') AS match_day, home_team, away_team, home_goals, away_goals,
       ['away_win', 'draw', 'home_win'][sign(home_goals::BIGINT - away_goals) + 2] AS result
FROM raw_matches QUALIFY pos <= 20
