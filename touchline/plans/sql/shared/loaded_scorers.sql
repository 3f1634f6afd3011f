WITH landed AS (
    SELECT league_id, player_id,
           first(COLUMNS(['player_name', 'team']) ORDER BY turn, pos),
           last(COLUMNS(['goals', 'assists', 'appearances']) ORDER BY turn, pos),
           TIMESTAMP '2025-07-01' AS fetched_at
    FROM {{scorer_rows}} GROUP BY league_id, player_id
)
SELECT landed.* REPLACE (kept.player_name AS player_name, kept.team AS team)
FROM landed JOIN raw_topscorers kept USING (league_id, player_id)
UNION ALL BY NAME
SELECT * FROM landed ANTI JOIN raw_topscorers USING (league_id, player_id)
UNION ALL BY NAME
SELECT * FROM raw_topscorers ANTI JOIN landed USING (league_id, player_id)
