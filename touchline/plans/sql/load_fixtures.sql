WITH files AS {{landed_files}}
FROM {{loaded_matches}}
