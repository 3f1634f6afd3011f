FROM {{staged_profiles}}
