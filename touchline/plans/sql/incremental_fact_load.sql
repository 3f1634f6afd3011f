WITH matches AS (FROM raw_matches ANTI JOIN fact_keys USING (match_id))
FROM {{facts}}
