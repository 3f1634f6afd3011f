SELECT * FROM (SELECT DISTINCT ON (match_id) * FROM {{fixture_rows}} ORDER BY turn, pos)
ANTI JOIN raw_matches USING (match_id)
