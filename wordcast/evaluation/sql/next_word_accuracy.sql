SELECT subcorpus, count(*) AS n_tests, count(best_word) AS n_answered, count(*) FILTER (rank_no = 1) AS n_top1,
       count(*) FILTER (rank_no <= 5) AS n_top5, avg(coalesce(1 / rank_no, 0)) AS mrr
FROM tests LEFT JOIN best USING (w1, w2) LEFT JOIN ranked USING (w1, w2, w3) GROUP BY ALL
