WITH results AS (
    SELECT league_id, year(match_date)::INTEGER AS year, month(match_date)::INTEGER AS month,
           (dayofweek(match_date) + 1)::INTEGER AS weekday, home_goals::BIGINT AS h, away_goals AS a
    FROM {{clean_matches}}
)
SELECT grain, league_id, year, month, weekday, count(*) AS matches,
       count(*) FILTER (h > a) AS home_wins, count(*) FILTER (h = a) AS draws,
       count(*) FILTER (h < a) AS away_wins, sum(h + a)::BIGINT AS goals,
       avg(h + a) AS goals_per_match
FROM (SELECT 'league_month' AS grain, league_id, year, month, h, a FROM results
      UNION ALL BY NAME SELECT 'league' AS grain, league_id, h, a FROM results
      UNION ALL BY NAME SELECT 'month' AS grain, year, month, h, a FROM results
      UNION ALL BY NAME SELECT 'weekday' AS grain, weekday, h, a FROM results
      UNION ALL BY NAME SELECT 'total' AS grain, h, a FROM results)
GROUP BY grain, league_id, year, month, weekday
