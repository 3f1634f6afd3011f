WITH latest AS (
    SELECT DISTINCT ON (league_id, team_name)
           * EXCLUDE (record_id, snapshot_date, group_no, entry_no), snapshot_date AS as_of
    FROM {{standings_entries}} WHERE length(team_name) <= 255
    ORDER BY snapshot_date DESC, record_id DESC, group_no DESC, entry_no DESC
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) FROM raw_standings ANTI JOIN latest USING (league_id, team_name)
