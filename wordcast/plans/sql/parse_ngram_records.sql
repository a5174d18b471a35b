SELECT line_id, ngram, match_count, n_fields FROM records
