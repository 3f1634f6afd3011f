SELECT league_id, player_id, snapshot_date, goals, assists,
       lag(snapshot_date) OVER w AS previous_date,
       goals::BIGINT - lag(goals) OVER w AS goals_gained,
       assists::BIGINT - lag(assists) OVER w AS assists_gained
FROM (SELECT DISTINCT ON (league_id, player_id, snapshot_date) * FROM {{scorer_records}}
      ORDER BY record_id DESC)
WINDOW w AS (PARTITION BY league_id, player_id ORDER BY snapshot_date)
