WITH matches AS {{clean_matches}}
SELECT league_id, coalesce(fixtures, 0) AS fixtures, coalesce(listed, 0) AS standings_teams,
       coalesce(facts, 0) AS facts, coalesce(teams, 0) AS teams,
       leader, top_scorer_id, latest_match_id
FROM (SELECT league_id, count(*) AS fixtures FROM raw_matches GROUP BY ALL)
FULL JOIN (SELECT league_id, count(DISTINCT match_id) AS facts, count(DISTINCT team) AS teams,
                  first(match_id ORDER BY match_date DESC, match_id) AS latest_match_id
           FROM {{sides}} GROUP BY ALL) USING (league_id)
FULL JOIN (SELECT league_id, count(*) AS listed,
                  first(team_name ORDER BY team_rank, team_name)
                      FILTER (team_rank IS NOT NULL) AS leader
           FROM raw_standings GROUP BY ALL) USING (league_id)
FULL JOIN (SELECT league_id,
                  first(player_id ORDER BY goals DESC, assists DESC, player_id) AS top_scorer_id
           FROM raw_topscorers GROUP BY ALL) USING (league_id)
WHERE league_id IS NOT NULL
