WITH finals AS {{final_records}}, updated AS (
    SELECT s.* REPLACE (f.home_goals AS home_goals, f.away_goals AS away_goals), 'updated' AS action
    FROM raw_matches s JOIN finals f USING (match_id)
    WHERE s.home_goals IS DISTINCT FROM f.home_goals OR s.away_goals IS DISTINCT FROM f.away_goals
)
SELECT * FROM updated
UNION ALL
SELECT *, 'unchanged' FROM raw_matches ANTI JOIN updated USING (match_id)
UNION ALL
SELECT match_id, league_id, home_team, away_team, home_goals, away_goals, match_date, 'inserted'
FROM finals ANTI JOIN raw_matches USING (match_id)
