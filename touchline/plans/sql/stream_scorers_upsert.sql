SELECT league_id, player_id,
       first(COLUMNS(['player_name', 'team']) ORDER BY snapshot_date NULLS FIRST, record_id),
       last(COLUMNS(['goals', 'assists', 'appearances'])
            ORDER BY snapshot_date NULLS FIRST, record_id),
       max(snapshot_date) AS as_of
FROM (FROM raw_topscorers UNION ALL BY NAME FROM {{scorer_records}})
GROUP BY league_id, player_id
