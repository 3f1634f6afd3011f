SELECT request_id, home_team || ' vs ' || away_team AS matchup,
       if(p.outcome = 'home_win', 'Home Win', 'Away Win') AS outcome,
       if(p.outcome = 'home_win', home_team, away_team) || ' wins' AS headline,
       printf('%.1f%%', confidence * 100) AS confidence_pct,
       printf('%.1f%%', p_home * 100) AS home_pct,
       printf('%.1f%%', p_draw * 100) AS draw_pct,
       printf('%.1f%%', p_away * 100) AS away_pct,
       concat_ws(' ', home_team, xg_home, '—', xg_away, away_team) AS goals_line
FROM {{rated_predictions}} p
