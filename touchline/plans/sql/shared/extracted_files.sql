-- The snapshots that the calls make, in the shape of landed files.
SELECT league_id, feed, fetched_at::DATE AS snapshot_date, response_id AS file_id,
       feed || '_' || snapshot_date || '.json' AS file_name,
       (snapshot_date, league_id) AS turn,
       CASE WHEN len(delivered) > 0 THEN 'api'
            WHEN feed = 'fixtures' THEN 'fallback' ELSE 'empty' END AS origin,
       CASE WHEN origin = 'fallback'
            THEN (SELECT list(body::JSON ORDER BY record_no) FROM fallback_fixtures)
            ELSE delivered END AS elements
FROM {{calls}}
WHERE feed IN ('fixtures', 'standings', 'topscorers')
QUALIFY row_number() OVER (PARTITION BY league_id, feed, fetched_at::DATE
                           ORDER BY fetched_at DESC, response_id DESC) = 1
