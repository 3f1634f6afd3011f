WITH known AS (SELECT team FROM {{staged_profiles}}), rated AS (SELECT team FROM team_ratings)
SELECT request_id,
       CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_name'
            WHEN home_team = away_team THEN 'same_team'
            WHEN home_team NOT IN (FROM known) THEN 'unknown_home'
            WHEN away_team NOT IN (FROM known) THEN 'unknown_away'
            ELSE 'ok' END AS live_verdict,
       CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_name'
            WHEN home_team NOT IN (FROM rated) THEN 'unknown_home'
            WHEN away_team NOT IN (FROM rated) THEN 'unknown_away'
            WHEN home_team = away_team THEN 'same_team'
            ELSE 'ok' END AS rated_verdict
FROM {{requests}}
