WITH matches AS {{clean_matches}}, observed AS (
    SELECT team, is_home, avg(gf) AS goals, avg((gf > ga)::INTEGER) AS rate
    FROM {{sides}} GROUP BY ALL HAVING count(*) >= 5
)
SELECT r.team, coalesce(h.goals, home_goals_avg) AS home_goals_avg,
       coalesce(a.goals, away_goals_avg) AS away_goals_avg,
       coalesce(h.rate, home_win_rate) AS home_win_rate,
       coalesce(a.rate, away_win_rate) AS away_win_rate, head_to_head_wins,
       h.team IS NOT NULL AS home_refreshed, a.team IS NOT NULL AS away_refreshed
FROM team_ratings r
LEFT JOIN (FROM observed WHERE is_home) h ON h.team = r.team
LEFT JOIN (FROM observed WHERE NOT is_home) a ON a.team = r.team
