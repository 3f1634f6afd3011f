WITH files AS {{extracted_files}}, matches AS {{loaded_matches}}, parts AS (
    SELECT league_id, 1 AS staged_matches FROM matches
    UNION ALL BY NAME
    SELECT league_id, 1 AS staged_standings, points AS standings_points FROM {{loaded_standings}}
    UNION ALL BY NAME
    SELECT league_id, 1 AS staged_scorers, goals AS scorer_goals FROM {{loaded_scorers}}
    UNION ALL BY NAME
    SELECT league_id, 1 AS facts, home_goals::BIGINT + away_goals AS fact_goals
    FROM {{passed_matches}}
)
SELECT league_id, count(COLUMNS('^(staged_.*|facts)$')),
       coalesce(sum(fact_goals), 0)::BIGINT AS fact_goals,
       coalesce(sum(standings_points), 0)::BIGINT AS standings_points,
       coalesce(sum(scorer_goals), 0)::BIGINT AS scorer_goals
FROM parts GROUP BY league_id
