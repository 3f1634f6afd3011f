WITH matches AS (FROM raw_matches)
SELECT match_id, is_home, league_id, team, opponent, gf, ga, pts FROM {{sides}}
