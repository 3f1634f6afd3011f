SELECT league_id, count(*) AS matches, avg((margin > 0)::INTEGER) AS home_win_rate,
       avg((margin = 0)::INTEGER) AS draw_rate, avg((margin < 0)::INTEGER) AS away_win_rate,
       avg(margin) AS mean_margin, sqrt(var_samp(margin) / count(*)) AS margin_error
FROM (SELECT league_id, home_goals - away_goals AS margin FROM {{clean_matches}})
GROUP BY league_id
