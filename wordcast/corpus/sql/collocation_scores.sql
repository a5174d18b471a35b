SELECT a AS left_word, b AS right_word, n2 AS bigram_count,
       log2(n2 * total / (l * r)) AS pmi, 2 * n2 / (l + r) AS dice
FROM (SELECT *, sum(n2) OVER (PARTITION BY a) AS l, sum(n2) OVER (PARTITION BY b) AS r, sum(n2) OVER () AS total
      FROM seen2)
WHERE n2 >= 5
