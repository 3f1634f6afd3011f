-- The probabilities for `gaps`, which holds the gap and the settings of its formula.
SELECT *, if(home_share >= away_share, 'home_win', 'away_win') AS outcome,
       home_share / (home_share + draw_share + away_share) AS p_home,
       draw_share / (home_share + draw_share + away_share) AS p_draw,
       away_share / (home_share + draw_share + away_share) AS p_away
FROM (SELECT *, if(gap BETWEEN low AND high, 0.32, 0.22)::DOUBLE AS draw_share,
             CASE WHEN gap > high THEN least(base + gap * slope, 0.8)
                  WHEN gap < low THEN greatest(1 - least(0.5 - gap * slope, 0.8) - 0.22, 0.05)
                  ELSE 0.38 + gap * 0.5 END AS home_share,
             CASE WHEN gap < low THEN least(0.5 - gap * slope, 0.8)
                  ELSE greatest(1 - home_share - draw_share, 0.05) END AS away_share
      FROM gaps)
