-- Per `scope`, team and venue of `matches`. Exact halves are representable after scaling.
SELECT scope, team, is_home, count(*) AS played,
       round(10000 * count(if(gf > ga, 1, NULL)) / count(*)) / 10000 AS win_rate,
       round(1000 * sum(gf) / count(gf)) / 1000 AS avg_gf,
       round(1000 * sum(ga) / count(ga)) / 1000 AS avg_ga
FROM {{sides}} GROUP BY scope, team, is_home HAVING played >= 5
