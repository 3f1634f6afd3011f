SELECT league_id, home_goals, away_goals, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY league_id) AS league_share,
       sum(count(*)) OVER (PARTITION BY home_goals, away_goals) / sum(count(*)) OVER ()
           AS overall_share
FROM {{clean_matches}} GROUP BY league_id, home_goals, away_goals
