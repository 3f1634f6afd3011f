SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) - count(http_status) AS no_answer,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (size > 0) AS delivered,
       count(*) FILTER (http_status = 200 AND size = 0) AS unusable, sum(size)::BIGINT AS records
FROM (SELECT feed, fetched_at, http_status, len(delivered) AS size FROM {{calls}})
GROUP BY feed, hour_start
