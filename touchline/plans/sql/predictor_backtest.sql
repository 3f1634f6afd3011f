WITH inputs AS {{prematch_inputs}}
SELECT league_id, count(*) AS matches,
       count(*) FILTER (sign(home_goals - away_goals) = if(outcome = 'home_win', 1, -1)) AS correct,
       -avg(ln([p_away, p_draw, p_home][sign(home_goals - away_goals) + 2])) AS log_loss
FROM {{live_forecasts}} GROUP BY league_id
