WITH matches AS (SELECT *, 0 AS scope FROM raw_matches)
SELECT * EXCLUDE (scope) FROM {{profiles}}
