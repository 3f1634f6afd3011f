WITH pairings AS {{requests}}, answers AS {{rated_forecasts}}
FROM {{published}}
