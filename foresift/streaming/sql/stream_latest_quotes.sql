SELECT * FROM $latest_quotes
