WITH ordered AS (
    SELECT *, row_number() OVER w AS number, lead(fetched_at) OVER w AS next_at FROM {{calls}}
    WINDOW w AS (PARTITION BY league_id, feed ORDER BY fetched_at, response_id)
), failed AS (
    SELECT *, number - row_number() OVER (PARTITION BY league_id, feed ORDER BY number) AS island
    FROM ordered WHERE len(delivered) = 0
)
SELECT first(response_id ORDER BY number) AS first_response_id, league_id, feed,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS calls,
       last(next_at ORDER BY number) AS recovered_at
FROM failed GROUP BY league_id, feed, island
