WITH matches AS (FROM {{clean_matches}} WHERE home_team <> away_team)
SELECT team, count(*)::INTEGER AS matches,
       string_agg('LD W'[pts + 1], '' ORDER BY match_date, match_id) AS form,
       sum(pts)::BIGINT AS points, sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       max(match_date) AS last_played
FROM (FROM {{sides}}
      QUALIFY row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC) <= 5)
GROUP BY team
