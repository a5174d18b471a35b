WITH counts AS (
  SELECT 0 AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3
  FROM kept WHERE pub_year BETWEEN 1950 AND 1999 GROUP BY ALL)
SELECT w1, w2, w3, probability, row_number() OVER (ORDER BY w1, w2, probability DESC NULLS LAST, w3) - 1 AS pos
FROM $scored
