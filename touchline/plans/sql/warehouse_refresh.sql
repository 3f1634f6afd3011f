WITH files AS {{landed_files}}, matches AS {{loaded_matches}}
SELECT (SELECT count(*) FROM matches) AS raw_matches,
       (SELECT count(*) FROM {{loaded_standings}}) AS raw_standings,
       (SELECT count(*) FROM {{loaded_scorers}}) AS raw_topscorers, *
FROM {{star_sizes}}
