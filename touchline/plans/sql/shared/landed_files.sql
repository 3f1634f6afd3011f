-- The snapshot files with their top-level elements, null unless the body is an array.
SELECT file_id, league_id, file_name, landed_at, split_part(file_name, '_', 1) AS feed,
       (file_name, file_id) AS turn,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
            THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS elements
FROM snapshot_files
WHERE regexp_full_match(file_name, '(fixtures|standings|topscorers)_.*\.json')
