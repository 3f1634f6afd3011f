SELECT response_id, (generate_subscripts(delivered, 1) - 1)::INTEGER AS pos, league_id, feed,
       coalesce(unnest(delivered)::VARCHAR, 'null') AS record
FROM {{calls}}
