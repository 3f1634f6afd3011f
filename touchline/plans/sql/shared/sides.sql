-- Each row of `matches` from both sides.
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts
FROM (SELECT matches.*, is_home,
             if(is_home, home_team, away_team) AS team,
             if(is_home, away_team, home_team) AS opponent,
             if(is_home, home_goals, away_goals) AS gf,
             if(is_home, away_goals, home_goals) AS ga
      FROM matches, (VALUES (true), (false)) venues(is_home))
