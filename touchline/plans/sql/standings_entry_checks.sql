FROM (SELECT record_id, group_no, entry_no, unnest(['played', 'goal_diff', 'points']) AS rule,
             league_id, team_name, unnest([played, goal_diff, points])::BIGINT AS stated,
             unnest([wins::BIGINT + draws + losses, goals_for::BIGINT - goals_against,
                     3 * wins::BIGINT + draws]) AS expected
      FROM {{standings_entries}})
WHERE stated <> expected
