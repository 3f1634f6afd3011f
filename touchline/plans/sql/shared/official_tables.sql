SELECT league_id, team_name AS team, team_rank::BIGINT AS pos, played::BIGINT AS p,
       wins::BIGINT AS w, draws::BIGINT AS d, losses::BIGINT AS l,
       coalesce(printf('%+d', goal_diff), '') AS gd, points::BIGINT AS pts
FROM raw_standings
