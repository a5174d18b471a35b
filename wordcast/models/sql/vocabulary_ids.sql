SELECT row_number() OVER by_count - 1 AS word_id, word, unigram_count,
       (sum(unigram_count) OVER by_count)::BIGINT AS running_count,
       running_count / nullif(sum(unigram_count) OVER (), 0) AS coverage
FROM unigrams WINDOW by_count AS (ORDER BY unigram_count DESC, word)
