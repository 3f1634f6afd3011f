-- The sizes of the star schema of `matches`.
WITH passed AS {{passed_matches}}
SELECT count(*) AS fact_matches,
       (SELECT count(*) FROM (SELECT home_team FROM passed UNION SELECT away_team FROM passed))
           AS dim_teams,
       count(DISTINCT match_date::DATE) AS dim_dates,
       count(DISTINCT [league_id]) AS dim_leagues,
       count(*) > 0 AS gold_layer_built
FROM passed
