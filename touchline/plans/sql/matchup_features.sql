WITH known AS {{staged_profiles}}
SELECT request_id, h.team IS NOT NULL AS home_known, a.team IS NOT NULL AS away_known,
       coalesce(h.hw, 0.4) AS hw, coalesce(h.hg, 1.2) AS hg,
       coalesce(a.aw, 0.3) AS aw, coalesce(a.ag, 1) AS ag
FROM {{requests}} LEFT JOIN known h ON h.team = home_team LEFT JOIN known a ON a.team = away_team
