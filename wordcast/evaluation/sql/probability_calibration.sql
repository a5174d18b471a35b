SELECT least(floor(10 * probability), 9)::INTEGER AS bin, count(*) AS n_tests,
       count(*) FILTER (w3 = best_word) AS n_hits, avg(probability) AS mean_probability,
       count(*) FILTER (w3 = best_word) / count(*) AS hit_rate
FROM tests JOIN best USING (w1, w2) GROUP BY ALL
