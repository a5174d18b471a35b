SELECT w1, w2, w3, n3, n_years, probability
FROM model
JOIN (SELECT w1, w2, w3, count(DISTINCT pub_year)::INTEGER AS n_years FROM dated GROUP BY ALL) USING (w1, w2, w3)
WHERE n3 >= 3 AND n_years >= 2
