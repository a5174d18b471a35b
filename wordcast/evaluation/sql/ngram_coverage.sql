SELECT subcorpus, count(*) AS n_tests, count(*) FILTER (n3 > 0) AS n_trigram,
       count(*) FILTER (n3 = 0 AND n2 > 0) AS n_bigram, count(*) FILTER (n2 = 0 AND e1 > 0) AS n_unigram,
       count(*) FILTER (e1 = 0) AS n_unknown
FROM test_estimates GROUP BY ALL
