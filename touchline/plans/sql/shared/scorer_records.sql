SELECT DISTINCT record_id, league_id, snapshot_date, player_id, player_name, stats[1].team AS team,
       coalesce(stats[1].goals, 0) AS goals, coalesce(stats[1].assists, 0) AS assists,
       coalesce(stats[1].appearances, 0) AS appearances
FROM scorer_feed
WHERE player_id IS NOT NULL AND stats[1] IS NOT NULL
