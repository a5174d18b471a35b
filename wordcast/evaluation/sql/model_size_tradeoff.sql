WITH shippable AS (FROM model WHERE probability > 0 AND n3 > 0),
cut_contexts AS (
  SELECT min_count, w1, w2, count(*) AS n_next, first(w3 ORDER BY probability DESC, w3) AS best_word
  FROM (SELECT DISTINCT n3 AS min_count FROM shippable) JOIN shippable ON n3 >= min_count GROUP BY ALL),
sizes AS (
  SELECT min_count, sum(n_next)::BIGINT AS n_trigrams, count(*) AS n_contexts FROM cut_contexts GROUP BY ALL),
outcomes AS (
  SELECT min_count, count(*) AS n_answered, count(*) FILTER (w3 = best_word) AS n_hits
  FROM tests JOIN cut_contexts USING (w1, w2) GROUP BY ALL)
SELECT min_count, n_trigrams, n_contexts, (SELECT count(*) FROM tests) AS n_tests,
       coalesce(n_answered, 0) AS n_answered, coalesce(n_hits, 0) AS n_hits
FROM sizes LEFT JOIN outcomes USING (min_count)
