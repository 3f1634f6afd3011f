-- The rated formula over the rows of `pairings` that name two different rated teams.
WITH gaps AS (
    SELECT pairings.*, h.home_goals_avg AS hg, a.away_goals_avg AS ag,
           (h.home_win_rate * 0.5 + hg / 5 * 0.3 + h.head_to_head_wins / 10 * 0.12 + 0.08)
           - (a.away_win_rate * 0.5 + ag / 5 * 0.3 + a.head_to_head_wins / 10 * 0.12) AS gap,
           -0.1 AS low, 0.15 AS high, 0.55 AS base, 0.6 AS slope
    FROM pairings
    JOIN team_ratings h ON h.team = home_team
    JOIN team_ratings a ON a.team = away_team
    WHERE home_team <> away_team
)
FROM {{forecasts}}
