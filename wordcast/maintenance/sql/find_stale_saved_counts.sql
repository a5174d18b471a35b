WITH reports AS (
  SELECT unnest([w2, w1 || ' ' || w2, w3, w2 || ' ' || w3]) AS ngram, unnest([c1, c2, n1, n2]) AS reported
  FROM saved_stats),
tallies AS (SELECT ngram, reported, count(*) AS times FROM reports WHERE reported IS NOT NULL GROUP BY ALL)
SELECT ngram, sum(times)::BIGINT AS n_reports, count(*) AS n_values,
       first(reported ORDER BY times DESC, reported DESC) AS usual_count,
       (sum(times) - max(times))::BIGINT AS n_deviating
FROM tallies GROUP BY ALL HAVING n_values >= 2
