WITH matches AS (FROM raw_matches)
SELECT (SELECT count(*) FROM raw_matches) AS raw_matches,
       (SELECT count(*) FROM raw_standings) AS raw_standings,
       (SELECT count(*) FROM raw_topscorers) AS raw_topscorers, *
FROM {{star_sizes}}
