SELECT league_id, feed, snapshot_date, file_id AS response_id, origin, len(elements) AS records
FROM {{extracted_files}}
