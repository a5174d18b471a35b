SELECT line_id, ngram, match_count, n_fields FROM records WHERE n_fields >= 4 AND match_count IS NOT NULL
