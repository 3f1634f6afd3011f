-- The isotonic fit at a point is the largest, over starts up to it, of the smallest mean of a
-- stretch from that start that reaches the point.
WITH pairings AS {{clean_matches}}, points AS (
    SELECT floor(gap * 1000 + 0.5)::BIGINT AS step, count(*) AS matches,
           count(*) FILTER (home_goals > away_goals) AS home_wins
    FROM {{rated_forecasts}} GROUP BY step
), stretches AS (
    SELECT origin.step AS start, p.*, sum(p.home_wins) OVER w / sum(p.matches) OVER w AS mean
    FROM points origin JOIN points p ON p.step >= origin.step
    WINDOW w AS (PARTITION BY origin.step ORDER BY p.step)
)
SELECT step AS gap, matches, home_wins, max(lowest) AS p_home
FROM (SELECT *, min(mean) OVER (PARTITION BY start ORDER BY step DESC) AS lowest FROM stretches)
GROUP BY ALL
