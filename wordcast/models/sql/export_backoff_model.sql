WITH level1 AS (SELECT word, n1 / sum(n1) OVER () AS p1 FROM seen1),
level2 AS (
  SELECT a, b, 0.75e0 * count(*) OVER h / sum(n2) OVER h AS g, (n2 - 0.75e0) / sum(n2) OVER h + g * p1 AS p2
  FROM seen2 JOIN level1 ON word = b WINDOW h AS (PARTITION BY a)),
level3 AS (
  SELECT w1, w2, w3, 0.75e0 * count(*) OVER h / sum(n3) OVER h AS g3,
         (n3 - 0.75e0) / sum(n3) OVER h + g3 * p2 AS p3
  FROM seen3 JOIN level2 ON a = w2 AND b = w3 WINDOW h AS (PARTITION BY w1, w2))
SELECT 1 AS n, word AS ngram, log10(p1) AS log10_prob,
       (SELECT log10(any_value(g)) FROM level2 WHERE a = word) AS log10_backoff
FROM level1
UNION ALL
SELECT 2, a || ' ' || b, log10(p2), (SELECT log10(any_value(g3)) FROM level3 WHERE w1 = a AND w2 = b) FROM level2
UNION ALL
SELECT 3, w1 || ' ' || w2 || ' ' || w3, log10(p3), NULL FROM level3
