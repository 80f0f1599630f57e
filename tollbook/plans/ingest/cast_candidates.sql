SELECT * EXCLUDE (source_original) FROM typed_candidates
