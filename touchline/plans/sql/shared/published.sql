-- `answers` rounded by their exact binary values, as printf does.
SELECT request_id, home_team, away_team, outcome,
       printf('%.3f', greatest(p_home, p_draw, p_away))::DOUBLE AS confidence,
       printf('%.3f', COLUMNS(['p_home', 'p_draw', 'p_away']))::DOUBLE,
       printf('%.1f', hg * 0.7 + ag * 0.3 * 0.85)::DOUBLE AS xg_home,
       printf('%.1f', ag * 0.7 + hg * 0.3 * 0.85)::DOUBLE AS xg_away
FROM answers
