SELECT match_id, CASE
    WHEN match_id NOT IN (SELECT match_id FROM raw_matches) THEN 'not_staged'
    WHEN match_id NOT IN (SELECT match_id FROM {{clean_matches}}) THEN 'not_clean'
    ELSE 'repeated' END AS problem, count(*) AS copies
FROM fact_keys GROUP BY match_id
HAVING count(*) > 1 OR match_id NOT IN (SELECT match_id FROM {{clean_matches}})
UNION ALL
SELECT match_id, 'not_loaded', 0 FROM {{clean_matches}} ANTI JOIN fact_keys USING (match_id)
