WITH counts AS (
  SELECT 0 AS grp, w1, w2, w3, sum(match_count * pow(0.5, greatest(2008 - pub_year, 0) / 25)) AS n3
  FROM dated GROUP BY ALL)
SELECT w1, w2, w3, n3 AS weighted_count, probability FROM $scored
