SELECT team, row_number() OVER (ORDER BY team) AS pos FROM {{staged_profiles}}
