WITH files AS {{landed_files}}
SELECT file_id, pos, feed, reason FROM {{checked_records}} WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, -1, feed, 'unreadable_file' FROM {{file_records}} WHERE records IS NULL
