-- The model of a relation counts(grp, w1, w2, w3, n3, ...), in which each grp is its own corpus.
WITH
word_counts AS (
  SELECT grp, word, sum(n3) AS n FROM (SELECT grp, unnest([w1, w2, w3]) AS word, n3 FROM counts) GROUP BY ALL),
pair_counts AS (
  SELECT grp, a, b, sum(n3) AS n
  FROM (SELECT grp, unnest([w1, w2]) AS a, unnest([w2, w3]) AS b, n3 FROM counts) GROUP BY ALL),
totals AS (SELECT grp, 3 * sum(n3) AS n FROM counts GROUP BY ALL),
all_counts AS (
  SELECT t.*, cast_to_type(u3.n, n3) AS n1, cast_to_type(b23.n, n3) AS n2, cast_to_type(totals.n, n3) AS c0,
         cast_to_type(u2.n, n3) AS c1, cast_to_type(b12.n, n3) AS c2
  FROM counts t
  JOIN pair_counts b12 ON b12.grp IS NOT DISTINCT FROM t.grp AND b12.a = w1 AND b12.b = w2
  JOIN pair_counts b23 ON b23.grp IS NOT DISTINCT FROM t.grp AND b23.a = w2 AND b23.b = w3
  JOIN word_counts u2 ON u2.grp IS NOT DISTINCT FROM t.grp AND u2.word = w2
  JOIN word_counts u3 ON u3.grp IS NOT DISTINCT FROM t.grp AND u3.word = w3
  JOIN totals ON totals.grp IS NOT DISTINCT FROM t.grp)
SELECT *, trigram_term + bigram_term + unigram_term AS probability
FROM (SELECT *, k3 * (n3 / nullif(c2, 0)) AS trigram_term,
             (1 - k3) * k2 * (n2 / nullif(c1, 0)) AS bigram_term,
             (1 - k3) * (1 - k2) * (n1 / nullif(c0, 0)) AS unigram_term
      FROM (SELECT *, CASE WHEN n2 >= 0 THEN (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) END AS k2,
                   CASE WHEN n3 >= 0 THEN (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) END AS k3
            FROM all_counts))
