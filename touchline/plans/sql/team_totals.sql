WITH matches AS (FROM raw_matches)
SELECT team, count(*) AS p, count(if(gf > ga, 1, NULL)) AS w, count(if(gf = ga, 1, NULL)) AS d,
       p - w - d AS l, (sum(gf) - sum(ga))::BIGINT AS goal_diff, 3 * w + d AS pts
FROM {{sides}} GROUP BY team
