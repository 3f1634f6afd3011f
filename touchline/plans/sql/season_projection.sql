WITH named AS (
    SELECT *, league_id AS scope FROM raw_matches
    WHERE league_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
), matches AS (FROM named WHERE home_goals >= 0 AND away_goals >= 0), known AS {{profiles}},
inputs AS (
    SELECT league_id, home_team, away_team, coalesce(h.hw, 0.33) AS hw, coalesce(h.hg, 1) AS hg,
           coalesce(a.aw, 0.25) AS aw, coalesce(a.ag, 1) AS ag
    FROM named
    LEFT JOIN known h ON h.scope = league_id AND h.team = home_team
    LEFT JOIN known a ON a.scope = league_id AND a.team = away_team
    WHERE home_goals IS NULL AND away_goals IS NULL
), odds AS {{live_forecasts}}
SELECT league_id, team, sum(pts)::BIGINT AS points, count(earned) AS remaining,
       sum(pts + coalesce(earned, 0)) AS projected_points
FROM (SELECT league_id, team, pts, NULL::DOUBLE AS earned FROM {{sides}}
      UNION ALL SELECT league_id, home_team, 0, 3 * p_home + p_draw FROM odds
      UNION ALL SELECT league_id, away_team, 0, 3 * p_away + p_draw FROM odds)
GROUP BY league_id, team
