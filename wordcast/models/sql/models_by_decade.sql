WITH counts AS (
  SELECT pub_year // 10 * 10 AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3
  FROM kept WHERE pub_year IS NOT NULL GROUP BY ALL)
SELECT grp AS decade, w1, w2, w3, n3, probability FROM $scored
