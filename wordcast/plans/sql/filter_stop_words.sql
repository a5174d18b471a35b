SELECT line_id, w1, w2, w3, match_count FROM kept
