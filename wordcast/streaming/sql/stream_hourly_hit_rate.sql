SELECT *, n_top1 / n_requests AS hit_rate
FROM (SELECT to_timestamp(floor(epoch(typed_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
             count(best_word) AS n_answered, count(*) FILTER (rank_no = 1) AS n_top1,
             count(*) FILTER (rank_no <= 5) AS n_top5
      FROM (SELECT *, chosen_word AS w3 FROM requests WHERE typed_at IS NOT NULL AND chosen_word IS NOT NULL)
      LEFT JOIN best USING (w1, w2) LEFT JOIN ranked USING (w1, w2, w3)
      GROUP BY ALL)
