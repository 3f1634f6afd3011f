SELECT scope, team,
       coalesce(max(win_rate) FILTER (is_home AND win_rate <> 0), 0.33) AS hw,
       coalesce(max(avg_gf) FILTER (is_home AND avg_gf <> 0), 1) AS hg,
       coalesce(max(win_rate) FILTER (NOT is_home AND win_rate <> 0), 0.25) AS aw,
       coalesce(max(avg_gf) FILTER (NOT is_home AND avg_gf <> 0), 1) AS ag
FROM {{venue_figures}} WHERE team IS NOT NULL GROUP BY scope, team
