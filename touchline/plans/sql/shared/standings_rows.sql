SELECT file_id, pos, turn, league_id,
       record ->> '$.team.name' AS team_name,
       (record ->> '$.rank')::INTEGER AS team_rank,
       (record ->> '$.all.played')::INTEGER AS played,
       (record ->> '$.all.win')::INTEGER AS wins,
       (record ->> '$.all.draw')::INTEGER AS draws,
       (record ->> '$.all.lose')::INTEGER AS losses,
       (record ->> '$.all.goals.for')::INTEGER AS goals_for,
       (record ->> '$.all.goals.against')::INTEGER AS goals_against,
       (record ->> '$.goalsDiff')::INTEGER AS goal_diff,
       (record ->> '$.points')::INTEGER AS points
FROM {{checked_records}}
WHERE feed = 'standings' AND reason IS NULL
