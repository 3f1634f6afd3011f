SELECT league_id, player_id,
       row_number() OVER (ORDER BY goals DESC, assists DESC, player_id, league_id) AS pos,
       player_name, team, goals, assists, appearances
FROM raw_topscorers
