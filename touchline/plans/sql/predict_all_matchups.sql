WITH matches AS (SELECT *, league_id AS scope FROM raw_matches), known AS {{profiles}}, inputs AS (
    SELECT scope AS league_id, h.team AS home_team, a.team AS away_team, h.hw, h.hg, a.aw, a.ag
    FROM known h JOIN known a USING (scope) WHERE h.team <> a.team
)
SELECT league_id, home_team, away_team, outcome, p_home, p_draw, p_away FROM {{live_forecasts}}
