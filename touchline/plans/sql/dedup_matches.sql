SELECT match_id, copies, records, record_id, league_id, kickoff,
       home_team, away_team, home_goals, away_goals
FROM (SELECT DISTINCT ON (match_id) * FROM {{fixture_records}}
      ORDER BY snapshot_date DESC, record_id DESC)
JOIN (SELECT match_id, count(*) AS copies, count(DISTINCT record_id) AS records
      FROM fixture_feed GROUP BY match_id) USING (match_id)
