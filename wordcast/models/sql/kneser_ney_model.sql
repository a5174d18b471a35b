WITH last_pairs AS (SELECT w2, w3, count(*) AS n FROM seen3 GROUP BY ALL),
pair_model AS (
  SELECT w2, w3, (n - 0.75e0 + 0.75e0 * count(*) OVER start * p1) / sum(n) OVER start AS p2
  FROM (SELECT *, count(*) OVER (PARTITION BY w3) / count(*) OVER () AS p1 FROM last_pairs)
  WINDOW start AS (PARTITION BY w2))
SELECT w1, w2, w3, (n3 - 0.75e0 + 0.75e0 * count(*) OVER context * p2) / sum(n3) OVER context AS probability
FROM seen3 JOIN pair_model USING (w2, w3)
WINDOW context AS (PARTITION BY w1, w2)
