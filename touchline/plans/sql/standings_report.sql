SELECT league_id, team, 'official' AS origin, * EXCLUDE (league_id, team) FROM {{official_tables}}
UNION ALL
SELECT league_id, team, 'computed', * EXCLUDE (league_id, team)
FROM {{computed_tables}} ANTI JOIN raw_standings USING (league_id)
