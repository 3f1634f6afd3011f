WITH matches AS {{clean_matches}}
SELECT team_name, team_id, count(*) OVER (PARTITION BY team_id) AS sharers, appearances AS matches
FROM {{team_keys}}
JOIN (SELECT team AS team_name, count(DISTINCT match_id) AS appearances FROM {{sides}} GROUP BY ALL)
    USING (team_name)
QUALIFY sharers > 1
