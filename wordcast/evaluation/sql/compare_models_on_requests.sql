WITH saved_best AS (
  SELECT w1, w2, first(w3 ORDER BY probability DESC, w3) AS saved_word FROM saved_model GROUP BY ALL),
outcomes AS (
  SELECT make_timestamp(epoch_us(typed_at))::DATE AS typed_on,
         coalesce(best_word = chosen_word, false) AS fresh, coalesce(saved_word = chosen_word, false) AS saved
  FROM requests LEFT JOIN best USING (w1, w2) LEFT JOIN saved_best USING (w1, w2)
  WHERE typed_at IS NOT NULL AND chosen_word IS NOT NULL AND w1 IS NOT NULL)
SELECT typed_on, count(*) AS n_requests, count(*) FILTER (fresh AND saved) AS both_right,
       count(*) FILTER (fresh AND NOT saved) AS fresh_only, count(*) FILTER (saved AND NOT fresh) AS saved_only,
       count(*) FILTER (NOT fresh AND NOT saved) AS neither_right
FROM outcomes GROUP BY ALL
