-- Each logged call with its records, an empty list if it has none.
SELECT *, CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON), '$.response') = 'ARRAY'
               THEN json_extract(TRY_CAST(body AS JSON), '$.response[*]')
               ELSE [] END AS delivered
FROM api_responses
