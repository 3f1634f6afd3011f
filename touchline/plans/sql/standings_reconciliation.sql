WITH matches AS {{clean_matches}}
SELECT o.league_id, team_name, count(match_id) AS own_played,
       coalesce(sum(pts), 0)::BIGINT AS own_points,
       coalesce(sum(gf - ga), 0)::BIGINT AS own_goal_diff,
       played - own_played AS played_gap, points - own_points AS points_gap,
       goal_diff - own_goal_diff AS goal_diff_gap,
       CASE WHEN own_played = 0 THEN 'no_matches'
            WHEN played_gap <> 0 OR points_gap <> 0 OR goal_diff_gap <> 0 THEN 'differs'
            WHEN played_gap + points_gap + goal_diff_gap IS NULL THEN 'incomplete'
            ELSE 'agrees' END AS verdict
FROM raw_standings o
LEFT JOIN {{sides}} s ON s.league_id = o.league_id AND team = team_name AND match_date < fetched_at
GROUP BY o.league_id, team_name, played, points, goal_diff
