SELECT line_id, subcorpus, line,
       CASE WHEN line IS NULL THEN 'null_line' WHEN n_fields < 4 THEN 'few_fields'
            WHEN match_count IS NULL THEN 'bad_count' WHEN len(w) <> 3 THEN 'not_trigram'
            ELSE 'stop_word' END AS reason
FROM records ANTI JOIN kept USING (line_id)
