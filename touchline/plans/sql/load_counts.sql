WITH files AS {{landed_files}}
SELECT feed,
       TRY_CAST(regexp_extract(file_name, '^[a-z]+_([\d-]{10})\.json$', 1) AS DATE)
           AS snapshot_date,
       count(*) AS files, count(*) FILTER (NOT readable) AS unreadable,
       sum(COLUMNS(['records', 'rejected', 'written']))::BIGINT
FROM {{load_log}} GROUP BY feed, snapshot_date
