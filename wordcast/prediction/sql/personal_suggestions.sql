WITH asked AS (FROM requests WHERE user_id IS NOT NULL AND typed_at IS NOT NULL AND w2 IS NOT NULL),
favourites AS (
  SELECT r.request_id, h.chosen_word AS favourite, count(*) AS times
  FROM asked r JOIN asked h ON h.user_id = r.user_id AND h.w2 = r.w2 AND h.typed_at < r.typed_at
  WHERE h.chosen_word IS NOT NULL GROUP BY r.request_id, h.chosen_word
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY times DESC, favourite) = 1)
SELECT request_id, coalesce(favourite, best_word) AS word,
       CASE WHEN favourite IS NOT NULL THEN 'user' WHEN best_word IS NOT NULL THEN 'corpus' ELSE 'none' END AS origin,
       coalesce(times, 0) AS times_chosen
FROM asked LEFT JOIN favourites USING (request_id) LEFT JOIN best USING (w1, w2)
