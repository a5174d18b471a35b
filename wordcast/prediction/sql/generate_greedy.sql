WITH RECURSIVE walks AS (
  SELECT request_id, w1, w2, []::VARCHAR[] AS phrase, 1e0 AS p FROM requests WHERE w1 IS NOT NULL
  UNION ALL
  SELECT request_id, w2, best_word, list_append(phrase, best_word), p * probability
  FROM walks JOIN best USING (w1, w2) WHERE len(phrase) < 10)
SELECT request_id, coalesce(array_to_string(phrase, ' '), '') AS continuation, len(phrase)::INTEGER AS n_words,
       p AS probability
FROM walks QUALIFY len(phrase) = max(len(phrase)) OVER (PARTITION BY request_id)
