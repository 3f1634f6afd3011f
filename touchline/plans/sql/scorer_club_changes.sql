WITH listings AS (
    SELECT *, first(team) OVER newest_first AS current_team,
           min(team) OVER newest_first = max(team) OVER newest_first AS in_final_run
    FROM {{scorer_records}} WHERE team IS NOT NULL
    WINDOW newest_first AS (PARTITION BY league_id, player_id
                            ORDER BY snapshot_date DESC, record_id DESC)
)
SELECT league_id, player_id, s.team AS staged_team, current_team, min(snapshot_date) AS since
FROM raw_topscorers s JOIN listings USING (league_id, player_id)
WHERE in_final_run AND s.team IS DISTINCT FROM current_team
GROUP BY ALL
