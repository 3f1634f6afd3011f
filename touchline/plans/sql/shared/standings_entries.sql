SELECT record_id, league_id, snapshot_date, group_no, entry_no, unnest(entry)
FROM (SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_no
      FROM (SELECT record_id, league_id, snapshot_date, unnest(standings) AS entries,
                   (generate_subscripts(standings, 1) - 1)::INTEGER AS group_no
            FROM (SELECT DISTINCT * FROM standings_feed)))
