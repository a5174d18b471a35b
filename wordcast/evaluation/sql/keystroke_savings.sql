WITH entered AS (SELECT *, length(chosen_word)::INTEGER AS word_length FROM requests WHERE chosen_word <> ''),
attempts AS (
  SELECT request_id, w1, w2, k, substr(chosen_word, 1, k) AS typed
  FROM (SELECT *, unnest(range(word_length)) AS k FROM entered)),
frequent AS (
  SELECT typed, word, n1 FROM (SELECT DISTINCT typed FROM attempts) JOIN seen1 ON starts_with(word, typed)
  -- Three places to fill, and at most two of the words can be repeats of a higher order.
  QUALIFY row_number() OVER (PARTITION BY typed ORDER BY n1 DESC, word) <= 5),
offers AS (
  SELECT request_id, k, w3 AS word, 3 AS ngram_order, probability AS score
  FROM attempts JOIN ranked USING (w1, w2) WHERE starts_with(w3, typed)
  UNION ALL
  SELECT request_id, k, b, 2, n2 FROM attempts JOIN seen2 ON a = w2 WHERE starts_with(b, typed)
  UNION ALL
  SELECT request_id, k, word, 1, n1 FROM attempts JOIN frequent USING (typed)),
shown AS (
  SELECT request_id, k, word AS chosen_word
  FROM (FROM offers QUALIFY ngram_order = max(ngram_order) OVER (PARTITION BY request_id, k, word))
  QUALIFY row_number() OVER (PARTITION BY request_id, k ORDER BY ngram_order DESC, score DESC, word) <= 3)
SELECT *, word_length - keys_needed AS keys_saved
FROM (SELECT request_id, word_length, coalesce(min(k), word_length)::INTEGER AS keys_needed
      FROM entered LEFT JOIN shown USING (request_id, chosen_word) GROUP BY request_id, word_length)
