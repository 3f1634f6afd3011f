WITH matches AS (FROM raw_matches)
FROM {{facts}}
