SELECT * FROM historical_events
UNION ALL BY NAME
SELECT * EXCLUDE (code_status, landed_at) FROM typed_candidates
