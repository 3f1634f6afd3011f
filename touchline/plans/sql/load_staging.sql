WITH files AS {{landed_files}}
SELECT * EXCLUDE (file_name) FROM {{load_log}}
