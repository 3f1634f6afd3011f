WITH pairings AS {{clean_matches}}
SELECT outcome, floor(p * 10 + 0.000001)::INTEGER AS bucket, count(*) AS forecasts,
       avg(p) AS mean_probability, avg(happened::INTEGER) AS observed_rate
FROM (SELECT unnest(['home_win', 'draw', 'away_win']) AS outcome,
             unnest([p_home, p_draw, p_away]) AS p,
             unnest([1, 0, -1]) = sign(home_goals - away_goals) AS happened
      FROM {{rated_forecasts}})
GROUP BY outcome, bucket
