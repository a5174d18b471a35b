SELECT w1, w2, w3, count(*) AS n_requests, count(DISTINCT user_id) AS n_users, min(typed_at) AS first_typed_at
FROM (SELECT *, regexp_extract_all(chosen_word, '[^\x09-\x0D ]+') AS chosen, chosen[1] AS w3 FROM requests)
ANTI JOIN seen3 USING (w1, w2, w3)
WHERE w1 IS NOT NULL AND len(chosen) = 1
  AND w1 NOT IN (FROM stop_words) AND w2 NOT IN (FROM stop_words) AND w3 NOT IN (FROM stop_words)
GROUP BY ALL HAVING n_users >= 2
