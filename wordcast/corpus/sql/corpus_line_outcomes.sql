SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY subcorpus) AS share
FROM (SELECT subcorpus,
             CASE WHEN line_id IN (SELECT line_id FROM kept) THEN 'kept'
                  WHEN line IS NULL THEN 'null_line' WHEN n_fields < 4 THEN 'few_fields'
                  WHEN match_count IS NULL THEN 'bad_count' WHEN len(w) <> 3 THEN 'not_trigram'
                  ELSE 'stop_word' END AS outcome,
             count(*) AS n_lines
      FROM records GROUP BY subcorpus, outcome)
