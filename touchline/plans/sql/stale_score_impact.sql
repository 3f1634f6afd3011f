WITH matches AS (
    SELECT s.*, sign(f.home_goals - f.away_goals) AS final_result
    FROM raw_matches s JOIN {{final_records}} f USING (match_id)
    WHERE s.home_goals IS DISTINCT FROM f.home_goals OR s.away_goals IS DISTINCT FROM f.away_goals
)
SELECT league_id, team, count(*) AS stale_matches, sum(pts)::BIGINT AS staged_points,
       sum([0, 1, 3][2 + if(is_home, final_result, -final_result)])::BIGINT AS final_points,
       final_points - staged_points AS points_change
FROM {{sides}} WHERE team IS NOT NULL GROUP BY league_id, team
