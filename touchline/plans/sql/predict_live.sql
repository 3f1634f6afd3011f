WITH answers AS {{live_answers}}
SELECT *, (SELECT count(*) FROM {{staged_profiles}}) AS profiled_teams FROM {{published}}
