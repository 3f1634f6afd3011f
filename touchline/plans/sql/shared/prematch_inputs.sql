WITH history AS (
    SELECT *, count(*) OVER home AS home_history, count(*) OVER away AS away_history,
           sum((home_goals > away_goals)::INTEGER) OVER home AS home_wins,
           sum((home_goals < away_goals)::INTEGER) OVER away AS away_wins,
           sum(home_goals) OVER home AS home_scored, sum(away_goals) OVER away AS away_scored
    FROM {{clean_matches}}
    WINDOW home AS (PARTITION BY home_team ORDER BY match_date
                    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           away AS (PARTITION BY away_team ORDER BY match_date
                    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), enough AS (
    SELECT *, if(home_history >= 5, home_history, NULL) AS home_rows,
           if(away_history >= 5, away_history, NULL) AS away_rows
    FROM history
)
SELECT *, coalesce(nullif(round(10000 * home_wins / home_rows) / 10000, 0), 0.33) AS hw,
       coalesce(nullif(round(1000 * home_scored / home_rows) / 1000, 0), 1) AS hg,
       coalesce(nullif(round(10000 * away_wins / away_rows) / 10000, 0), 0.25) AS aw,
       coalesce(nullif(round(1000 * away_scored / away_rows) / 1000, 0), 1) AS ag
FROM enough
