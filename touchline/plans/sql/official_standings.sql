FROM {{official_tables}}
