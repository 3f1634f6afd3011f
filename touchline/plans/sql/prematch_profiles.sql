SELECT match_id, home_history, away_history, hw, hg, aw, ag FROM {{prematch_inputs}}
