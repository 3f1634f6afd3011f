WITH answers AS {{live_answers}}
SELECT coalesce(live.outcome, 'refused') AS live_outcome,
       coalesce(rated.outcome, 'refused') AS rated_outcome, count(*) AS requests,
       avg(abs(live.p_home - rated.p_home)) AS mean_gap,
       max(abs(live.p_home - rated.p_home)) AS max_gap
FROM {{requests}}
LEFT JOIN {{published}} live USING (request_id)
LEFT JOIN {{rated_predictions}} rated USING (request_id)
GROUP BY live_outcome, rated_outcome
