SELECT line_id, subcorpus, w1, w2, w3, pub_year, match_count, volume_count FROM kept
