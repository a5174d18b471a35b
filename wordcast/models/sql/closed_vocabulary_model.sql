WITH folded AS (SELECT word, if(unigram_count < 5, '<unk>', word) AS token FROM unigrams),
counts AS (
  SELECT 0 AS grp, a.token AS w1, b.token AS w2, c.token AS w3, sum(n3)::BIGINT AS n3
  FROM trigrams t JOIN folded a ON a.word = t.w1 JOIN folded b ON b.word = t.w2 JOIN folded c ON c.word = t.w3
  GROUP BY ALL)
SELECT w1, w2, w3, n3, probability FROM $scored
