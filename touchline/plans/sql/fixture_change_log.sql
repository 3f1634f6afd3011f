WITH fields AS (
    SELECT record_id, match_id, snapshot_date,
           unnest(['kickoff', 'match_status', 'home_team', 'away_team',
                   'home_goals', 'away_goals']) AS field,
           unnest([kickoff, match_status, home_team, away_team,
                   home_goals::VARCHAR, away_goals::VARCHAR]) AS new_value
    FROM {{fixture_records}}
)
SELECT record_id, field, match_id, snapshot_date, lag(new_value) OVER w AS old_value, new_value
FROM fields
WINDOW w AS (PARTITION BY match_id, field ORDER BY snapshot_date, record_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
