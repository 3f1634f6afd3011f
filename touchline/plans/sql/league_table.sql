FROM {{computed_tables}}
