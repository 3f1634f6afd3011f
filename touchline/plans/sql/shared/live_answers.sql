WITH known AS {{staged_profiles}}, inputs AS (
    SELECT request_id, home_team, away_team, h.hw, h.hg, a.aw, a.ag
    FROM {{requests}} JOIN known h ON h.team = home_team JOIN known a ON a.team = away_team
    WHERE home_team <> away_team
)
FROM {{live_forecasts}}
