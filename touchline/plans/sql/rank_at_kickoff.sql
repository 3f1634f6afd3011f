WITH finished AS (
    SELECT DISTINCT ON (match_id) *, match_date::DATE AS match_day FROM {{fixture_records}}
    WHERE match_status = 'FT' AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND home_goals >= 0 AND away_goals >= 0 AND match_date IS NOT NULL
    ORDER BY snapshot_date DESC, record_id DESC
), held AS (
    SELECT match_id, team_name,
           last(team_rank ORDER BY snapshot_date, record_id, group_no, entry_no) AS team_rank
    FROM (SELECT match_id, league_id, match_day, unnest([home_team, away_team]) AS team_name
          FROM finished)
    JOIN {{standings_entries}} USING (league_id, team_name)
    WHERE team_rank IS NOT NULL AND snapshot_date < match_day
    GROUP BY ALL
)
SELECT f.match_id, league_id, match_day, h.team_rank AS home_rank, a.team_rank AS away_rank,
       sign(home_goals - away_goals) * sign(home_rank::BIGINT - away_rank) > 0 AS upset
FROM finished f
LEFT JOIN held h ON h.match_id = f.match_id AND h.team_name = home_team
LEFT JOIN held a ON a.match_id = f.match_id AND a.team_name = away_team
