WITH files AS {{landed_files}},
     matches AS (SELECT DISTINCT ON (match_id) * FROM {{fixture_rows}} ORDER BY turn, pos)
FROM {{facts}}
