-- Model 0 counts all lines, and every other model all but those of one collection.
WITH positive AS MATERIALIZED (SELECT subcorpus, w1, w2, w3, match_count FROM kept WHERE match_count > 0),
parts AS MATERIALIZED (
  SELECT subcorpus, row_number() OVER (ORDER BY subcorpus) AS m FROM (SELECT DISTINCT subcorpus FROM positive)),
t AS MATERIALIZED (
  SELECT m, w1, w2, w3, sum(match_count)::DOUBLE AS n
  FROM positive l, (FROM parts UNION ALL SELECT NULL, 0) p
  WHERE m = 0 OR l.subcorpus IS DISTINCT FROM p.subcorpus GROUP BY ALL),
b AS (SELECT m, x, y, sum(n) AS n FROM (SELECT m, unnest([w1, w2]) AS x, unnest([w2, w3]) AS y, n FROM t) GROUP BY ALL),
u AS (SELECT m, x, sum(n) AS n FROM (SELECT m, unnest([w1, w2, w3]) AS x, n FROM t) GROUP BY ALL),
asked AS (FROM tests, (SELECT m, 3 * sum(n) AS c0 FROM t GROUP BY m)),
found AS (
  SELECT q.m, passage_id, word_no, c0, coalesce(t.n, 0) AS n3, coalesce(last_pair.n, 0) AS n2,
         last_word.n AS n1, first_pair.n AS c2, middle.n AS c1
  FROM asked q
  LEFT JOIN t ON t.m = q.m AND t.w1 = q.w1 AND t.w2 = q.w2 AND t.w3 = q.w3
  LEFT JOIN b last_pair ON last_pair.m = q.m AND last_pair.x = q.w2 AND last_pair.y = q.w3
  LEFT JOIN b first_pair ON first_pair.m = q.m AND first_pair.x = q.w1 AND first_pair.y = q.w2
  LEFT JOIN u last_word ON last_word.m = q.m AND last_word.x = q.w3
  LEFT JOIN u middle ON middle.m = q.m AND middle.x = q.w2),
scores AS MATERIALIZED (
  SELECT m, passage_id, word_no,
         (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3,
         ln(k3 * coalesce(n3 / c2, 0) + (1 - k3) * k2 * coalesce(n2 / c1, 0)
            + (1 - k3) * (1 - k2) * n1 / c0) AS log_score
  FROM found),
outcomes AS (
  SELECT r.m, count(*) - count(r.log_score) AS n_lost_tests, count(r.log_score) AS n_scored,
         exp(-avg(f.log_score) FILTER (r.log_score IS NOT NULL)) AS full_perplexity,
         exp(-avg(r.log_score)) AS reduced_perplexity
  FROM scores r JOIN scores f USING (passage_id, word_no)
  WHERE f.m = 0 AND f.log_score IS NOT NULL GROUP BY r.m)
SELECT subcorpus,
       (SELECT count(*) FROM t WHERE t.m = 0) - (SELECT count(*) FROM t WHERE t.m = parts.m) AS n_lost_trigrams,
       coalesce(n_lost_tests, 0) AS n_lost_tests, coalesce(n_scored, 0) AS n_scored,
       full_perplexity, reduced_perplexity
FROM parts LEFT JOIN outcomes USING (m)
