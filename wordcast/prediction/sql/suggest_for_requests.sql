WITH frequent AS (
  SELECT prefix, word, n1 FROM (SELECT DISTINCT prefix FROM requests) JOIN seen1 ON starts_with(word, prefix)
  -- Three places to fill, and at most two of the words can be repeats of a higher order.
  QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY n1 DESC, word) <= 5),
offers AS (
  SELECT request_id, w3 AS word, 3 AS ngram_order, probability AS score
  FROM requests JOIN ranked USING (w1, w2) WHERE starts_with(w3, prefix)
  UNION ALL
  SELECT request_id, b, 2, n2 FROM requests JOIN seen2 ON a = w2 WHERE starts_with(b, prefix)
  UNION ALL
  SELECT request_id, word, 1, n1 FROM requests JOIN frequent USING (prefix))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY ngram_order DESC, score DESC, word)::INTEGER AS rank_no,
       word, ngram_order
FROM (FROM offers QUALIFY ngram_order = max(ngram_order) OVER (PARTITION BY request_id, word))
QUALIFY rank_no <= 3
