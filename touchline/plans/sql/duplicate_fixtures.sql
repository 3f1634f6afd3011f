WITH named AS (
    SELECT *, list_sort([home_team, away_team]) AS teams FROM raw_matches
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT a.match_id, b.match_id AS other_match_id, league_id, a.home_team <> b.home_team AS swapped,
       abs(epoch_us(a.match_date) - epoch_us(b.match_date)) // 1000000 AS seconds_apart
FROM named a JOIN named b USING (league_id, teams)
WHERE a.match_id < b.match_id
  AND b.match_date BETWEEN a.match_date - INTERVAL 48 HOURS AND a.match_date + INTERVAL 48 HOURS
