SELECT *, NULL::VARCHAR AS source_original FROM candidate_events
