WITH unknown AS (
  SELECT * FROM tokens WHERE w3 NOT IN (SELECT word FROM seen1) AND w3 NOT IN (FROM stop_words)),
-- Every word with one character replaced by a space, or with a space inserted.
patterns AS (
  SELECT word, cut, substr(word, 1, i) || ' ' || substr(word, i + 1 + cut) AS pattern
  FROM (SELECT *, unnest(range(length(word) + 1 - cut)) AS i
        FROM (SELECT word, unnest([0, 1]) AS cut FROM (SELECT word FROM seen1 UNION SELECT w3 FROM unknown)))),
neighbours AS (
  SELECT DISTINCT x.word AS w3, y.word AS candidate, n1
  FROM patterns x JOIN patterns y USING (pattern) JOIN seen1 ON seen1.word = y.word
  WHERE x.word <> y.word)
SELECT passage_id, word_no, u.w3 AS word,
       first(candidate ORDER BY coalesce(n3, 0) DESC, coalesce(n2, 0) DESC, n1 DESC, candidate) AS correction,
       count(candidate)::INTEGER AS n_candidates
FROM unknown u LEFT JOIN neighbours USING (w3)
LEFT JOIN seen3 t ON t.w1 = u.w1 AND t.w2 = u.w2 AND t.w3 = candidate
LEFT JOIN seen2 ON a = u.w2 AND b = candidate
GROUP BY ALL
