WITH matches AS {{clean_matches}}
SELECT league_id, player_id, team, goals, team_goals, goals / nullif(team_goals, 0) AS goal_share,
       goals / nullif(appearances, 0) AS goals_per_game
FROM raw_topscorers
LEFT JOIN (SELECT league_id, team, sum(gf)::BIGINT AS team_goals FROM {{sides}} GROUP BY ALL)
    USING (league_id, team)
