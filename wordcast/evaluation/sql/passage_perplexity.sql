WITH scores AS (
  SELECT passage_id, e1 > 0 AS known,
         (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3,
         CASE WHEN known THEN ln(k3 * e3 + (1 - k3) * k2 * e2 + (1 - k3) * (1 - k2) * e1) END AS log_score
  FROM test_estimates)
SELECT passage_id, count(*) FILTER (known) AS n_scored, count(*) FILTER (NOT known) AS n_unknown,
       exp(-avg(log_score)) AS perplexity
FROM passages LEFT JOIN scores USING (passage_id) GROUP BY ALL
