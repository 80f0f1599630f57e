SELECT * FROM historical_events
