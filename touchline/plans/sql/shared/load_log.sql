SELECT file_id, league_id, file_name, feed, listed.records IS NOT NULL AS readable,
       coalesce(len(listed.records), 0) AS records, coalesce(bad, 0) AS rejected,
       coalesce(if(feed = 'fixtures', added, good), 0) AS written
FROM {{file_records}} listed
LEFT JOIN (SELECT file_id, count(reason) AS bad, count(*) - count(reason) AS good
           FROM {{checked_records}} GROUP BY file_id) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS added
           FROM {{inserted_matches}} GROUP BY file_id) USING (file_id)
