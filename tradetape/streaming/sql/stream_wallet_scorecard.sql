SELECT * EXCLUDE (sort_position) FROM ({{wallet_scorecard}})
