SELECT * EXCLUDE (league_id, record, reason),
       (record ->> '$.fixture.id')::BIGINT AS match_id,
       (record ->> '$.league.id')::BIGINT AS league_id,
       record ->> '$.teams.home.name' AS home_team,
       record ->> '$.teams.away.name' AS away_team,
       (record ->> '$.goals.home')::INTEGER AS home_goals,
       (record ->> '$.goals.away')::INTEGER AS away_goals,
       left(record ->> '$.fixture.date', 19)::TIMESTAMP AS match_date
FROM {{checked_records}}
WHERE feed = 'fixtures' AND reason IS NULL
