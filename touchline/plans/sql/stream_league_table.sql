WITH matches AS (
    FROM (SELECT DISTINCT ON (match_id) * FROM {{fixture_records}}
          ORDER BY snapshot_date DESC, record_id DESC)
    WHERE match_status = 'FT' AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND home_goals >= 0 AND away_goals >= 0
), totals AS (
    SELECT league_id, team, count(*) AS p, count(if(gf > ga, 1, NULL)) AS w,
           count(if(gf = ga, 1, NULL)) AS d, p - w - d AS l, sum(gf - ga)::BIGINT AS goal_diff,
           3 * w + d AS pts
    FROM {{sides}} GROUP BY league_id, team
)
SELECT league_id, team,
       row_number() OVER (PARTITION BY league_id ORDER BY pts DESC, goal_diff DESC, team) AS pos,
       * EXCLUDE (league_id, team)
FROM totals
