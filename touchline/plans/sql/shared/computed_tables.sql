WITH matches AS (FROM raw_matches), totals AS (
    SELECT league_id, team, count(*) AS p, count(if(gf > ga, 1, NULL)) AS w,
           count(if(gf = ga, 1, NULL)) AS d, (sum(gf) - sum(ga))::BIGINT AS difference
    FROM {{sides}} GROUP BY league_id, team
)
SELECT league_id, team,
       row_number() OVER (PARTITION BY league_id ORDER BY 3 * w + d DESC,
                          difference DESC NULLS FIRST, team NULLS LAST) AS pos,
       p, w, d, p - w - d AS l, coalesce(printf('%+d', difference), '') AS gd, 3 * w + d AS pts
FROM totals
