WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS size
  FROM (SELECT b AS word, 'left' AS side, a AS neighbour FROM seen2 UNION ALL SELECT a, 'right', b FROM seen2)
  QUALIFY size >= 5)
SELECT x.word AS word_a, y.word AS word_b, count(*) AS n_shared, count(*) / (x.size + y.size - count(*)) AS jaccard
FROM members x JOIN members y USING (side, neighbour) WHERE x.word < y.word
GROUP BY x.word, y.word, x.size, y.size HAVING 10 * count(*) >= 3 * (x.size + y.size - count(*))
