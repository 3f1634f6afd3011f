FROM {{rated_predictions}}
