SELECT request_id, coalesce(outcome, 'refused') AS outcome, p_home, p_draw, p_away
FROM {{requests}} LEFT JOIN {{live_answers}} USING (request_id)
