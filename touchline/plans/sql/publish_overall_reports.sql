SELECT 'matches' AS report,
       row_number() OVER (ORDER BY match_date DESC NULLS FIRST, match_id) AS pos,
       league_id, match_id, strftime(match_date, '%Y-%m-%d') AS match_day,
       home_team, away_team, home_goals, away_goals
FROM raw_matches QUALIFY pos <= 20
UNION ALL BY NAME
SELECT 'table' AS report, * EXCLUDE (league_id)
FROM (WITH raw_matches AS (SELECT * REPLACE (0 AS league_id) FROM main.raw_matches)
      FROM {{computed_tables}})
UNION ALL BY NAME
SELECT 'scorers' AS report,
       row_number() OVER (ORDER BY goals DESC, assists DESC, player_id, league_id) AS pos,
       league_id, player_id, player_name, team, goals, assists, appearances
FROM raw_topscorers QUALIFY pos <= 10
