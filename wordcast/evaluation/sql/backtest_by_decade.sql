WITH counts AS (
  SELECT tested.decade AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3
  FROM (SELECT DISTINCT decade FROM dated) tested JOIN dated ON dated.decade < tested.decade GROUP BY ALL),
predictions AS (
  SELECT grp AS decade, w1, w2, first(w3 ORDER BY probability DESC, w3) AS predicted FROM $scored GROUP BY ALL)
SELECT decade, sum(match_count)::BIGINT AS test_count,
       sum(if(predicted IS NOT NULL, match_count, 0))::BIGINT AS answered_count,
       sum(if(predicted = w3, match_count, 0))::BIGINT AS hit_count
FROM dated LEFT JOIN predictions USING (decade, w1, w2) GROUP BY ALL
