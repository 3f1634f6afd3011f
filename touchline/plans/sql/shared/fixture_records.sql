SELECT DISTINCT record_id, league_id, snapshot_date, landed_at, match_id, kickoff, match_status,
       teams.home AS home_team, teams.away AS away_team,
       goals.home AS home_goals, goals.away AS away_goals,
       CASE WHEN regexp_full_match(kickoff, '[\d-]{10}T[\d:]{8}(Z|[+-]\d\d:\d\d)?')
            THEN TRY_CAST(kickoff[:19] AS TIMESTAMP) END AS match_date
FROM fixture_feed
WHERE match_id IS NOT NULL
