SELECT row_number() OVER (ORDER BY n_left + n_right DESC, word)::INTEGER AS rank_no, *
FROM (SELECT word, (SELECT count(*) FROM seen2 WHERE b = word) AS n_left,
             (SELECT count(*) FROM seen2 WHERE a = word) AS n_right, n1 AS unigram_count
      FROM seen1)
QUALIFY rank_no <= 100
