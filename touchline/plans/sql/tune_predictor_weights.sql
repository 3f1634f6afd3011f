WITH matches AS (SELECT *, 0 AS scope FROM {{clean_matches}} WHERE match_date < '2025-01-15'),
known AS {{profiles}}, grid AS (
    FROM unnest([0.35, 0.55, 0.75]::DOUBLE[]) w(win_weight),
         unnest([0.15, 0.35, 0.55]::DOUBLE[]) g(goal_weight),
         unnest([0, 0.05, 0.1]::DOUBLE[]) b(home_bonus)
), gaps AS (
    SELECT grid.*, sign(home_goals - away_goals) AS result,
           (coalesce(h.hw, 0.33) * win_weight + coalesce(h.hg, 1) / 4 * goal_weight + home_bonus)
           - (coalesce(a.aw, 0.25) * win_weight + coalesce(a.ag, 1) / 4 * goal_weight) AS gap,
           -0.08 AS low, 0.12 AS high, 0.5 AS base, 0.65 AS slope
    FROM grid, {{clean_matches}}
    LEFT JOIN known h ON h.team = home_team
    LEFT JOIN known a ON a.team = away_team
    WHERE match_date >= '2025-01-15'
)
SELECT win_weight, goal_weight, home_bonus,
       -avg(ln([p_away, p_draw, p_home][result + 2])) AS log_loss
FROM grid LEFT JOIN {{forecasts}} USING (win_weight, goal_weight, home_bonus)
GROUP BY ALL
