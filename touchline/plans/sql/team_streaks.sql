WITH matches AS (FROM {{clean_matches}} WHERE home_team <> away_team)
SELECT team,
       list_max([length(run) FOR run IN regexp_split_to_array(season, '[DL]')]) AS longest_winning,
       list_max([length(run) FOR run IN regexp_split_to_array(season, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(season, '[WD]')]) AS longest_losing,
       season[-1] AS current_result,
       length(season) - length(rtrim(season, season[-1])) AS current_length
FROM (SELECT team, string_agg('LD W'[pts + 1], '' ORDER BY match_date, match_id) AS season
      FROM {{sides}} GROUP BY team)
