WITH archived AS (
    SELECT 'fixtures' AS feed, record_id, league_id, snapshot_date, landed_at FROM fixture_feed
    UNION SELECT 'standings', record_id, league_id, snapshot_date, landed_at FROM standings_feed
    UNION SELECT 'topscorers', record_id, league_id, snapshot_date, landed_at FROM scorer_feed
), spaced AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY feed) AS newest,
           lag(snapshot_date) OVER (PARTITION BY feed, league_id ORDER BY snapshot_date) AS previous
    FROM archived
)
SELECT feed, league_id, count(*) AS records, count(DISTINCT snapshot_date) AS snapshot_days,
       max(snapshot_date) AS last_snapshot,
       nullif(max(snapshot_date - previous), 0)::INTEGER AS longest_gap,
       min(newest - snapshot_date)::INTEGER AS days_behind,
       count(*) FILTER (landed_at::DATE > snapshot_date) AS late_records
FROM spaced GROUP BY feed, league_id
