SELECT file_id, pos, turn, league_id,
       (record ->> '$.player.id')::BIGINT AS player_id,
       record ->> '$.player.name' AS player_name,
       record ->> '$.statistics[0].team.name' AS team,
       coalesce((record ->> '$.statistics[0].goals.total')::INTEGER, 0) AS goals,
       coalesce((record ->> '$.statistics[0].goals.assists')::INTEGER, 0) AS assists,
       coalesce((record ->> '$.statistics[0].games.appearences')::INTEGER, 0) AS appearances
FROM {{checked_records}}
WHERE feed = 'topscorers' AND reason IS NULL
