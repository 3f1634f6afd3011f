SELECT DISTINCT request_id, home_team, away_team FROM matchups
