WITH matches AS (
    SELECT *, date_trunc('month', match_date)::DATE AS played_in FROM {{clean_matches}}
), totals AS (
    SELECT league_id, month_start, team, count(*) AS played, sum(pts)::BIGINT AS points,
           sum(gf - ga)::BIGINT AS goal_diff
    FROM {{sides}}
    JOIN (SELECT DISTINCT league_id, played_in AS month_start FROM matches) USING (league_id)
    WHERE played_in <= month_start
    GROUP BY ALL
)
SELECT league_id, month_start, team,
       row_number() OVER (PARTITION BY league_id, month_start
                          ORDER BY points DESC, goal_diff DESC, team) AS pos,
       played, points, goal_diff
FROM totals
