WITH new_best AS (
  SELECT w1, w2, w3 AS new_word, probability AS new_probability
  FROM model_with_additions WHERE probability > 0
  QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3) = 1)
SELECT w1, w2,
       CASE WHEN best_word IS NULL THEN 'insert' WHEN new_word IS NULL THEN 'delete' ELSE 'update' END AS action,
       best_word AS old_word, new_word, new_probability
FROM best FULL JOIN new_best USING (w1, w2) WHERE best_word IS DISTINCT FROM new_word
