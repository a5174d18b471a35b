SELECT chosen_word AS word, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       min(typed_at) AS first_typed_at
FROM requests
WHERE chosen_word <> '' AND chosen_word NOT IN (SELECT word FROM seen1) AND chosen_word NOT IN (FROM stop_words)
GROUP BY ALL
