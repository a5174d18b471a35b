WITH counts AS (
  SELECT subcorpus AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3
  FROM kept WHERE subcorpus IS NOT NULL GROUP BY ALL)
SELECT own.grp AS subcorpus, w1, w2, w3, own.probability AS own_probability,
       model.probability AS general_probability, (own.probability + model.probability) / 2 AS probability
FROM $scored own JOIN model USING (w1, w2, w3)
