SELECT league_id, player_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY goals DESC, assists DESC, player_id)::INTEGER AS pos,
       player_name, team, goals, assists, appearances
FROM raw_topscorers QUALIFY pos <= 10
