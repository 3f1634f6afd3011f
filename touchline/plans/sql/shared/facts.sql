-- The facts of `matches`.
WITH ids AS MATERIALIZED {{team_keys}}
SELECT match_id, strftime(match_date, '%Y%m%d')::INTEGER AS date_id, league_id,
       home.team_id AS home_team_id, away.team_id AS away_team_id, home_goals, away_goals
FROM {{passed_matches}}
JOIN ids home ON home.team_name = home_team
JOIN ids away ON away.team_name = away_team
