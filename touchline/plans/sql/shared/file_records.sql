-- Each row of `files` with its list of records, null if the file is unreadable.
SELECT * EXCLUDE (elements),
       CASE WHEN feed <> 'standings' OR len(elements) = 0 THEN elements
            WHEN json_type(elements[1], '$.league.standings') = 'ARRAY'
             AND len(list_filter(json_type(elements[1], '$.league.standings[*]'),
                                 lambda kind: kind IS DISTINCT FROM 'ARRAY')) = 0
            THEN json_extract(elements[1], '$.league.standings[*][*]') END AS records
FROM files
