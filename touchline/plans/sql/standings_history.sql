WITH daily AS (
    SELECT DISTINCT ON (league_id, team_name, snapshot_date) * FROM {{standings_entries}}
    WHERE team_name IS NOT NULL ORDER BY record_id DESC, group_no DESC, entry_no DESC
), starts AS (
    FROM daily
    QUALIFY [team_rank, played, points] IS DISTINCT FROM lag([team_rank, played, points])
        OVER (PARTITION BY league_id, team_name ORDER BY snapshot_date)
)
SELECT league_id, team_name, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY league_id, team_name ORDER BY snapshot_date)
           AS valid_to,
       team_rank, played, points
FROM starts
