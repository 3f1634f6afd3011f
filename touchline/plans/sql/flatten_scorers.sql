WITH files AS {{landed_files}}
SELECT * EXCLUDE (turn) FROM {{scorer_rows}}
