WITH ids AS (SELECT word, row_number() OVER (ORDER BY unigram_count DESC, word) - 1 AS id FROM unigrams)
SELECT *, min(pos) OVER context AS context_start, count(*) OVER context AS context_size
FROM (SELECT a.id AS id1, b.id AS id2, c.id AS id3, probability,
             row_number() OVER (ORDER BY a.id, b.id, probability DESC, c.id) - 1 AS pos
      FROM ranked JOIN ids a ON a.word = w1 JOIN ids b ON b.word = w2 JOIN ids c ON c.word = w3)
WINDOW context AS (PARTITION BY id1, id2)
