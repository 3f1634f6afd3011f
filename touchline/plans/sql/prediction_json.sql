SELECT request_id, to_json({
    outcome: outcome,
    confidence: confidence,
    probabilities: {home_win: p_home, draw: p_draw, away_win: p_away},
    expected_goals: {home: xg_home, away: xg_away}
})::VARCHAR AS document
FROM {{rated_predictions}}
