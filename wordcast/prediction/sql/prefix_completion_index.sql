SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY unigram_count DESC, word)::INTEGER AS rank_no,
       word, unigram_count, unigram_count / sum(unigram_count) OVER (PARTITION BY prefix) AS share
FROM (SELECT *, unnest([substr(word, 1, i) FOR i IN range(1, least(length(word), 6) + 1)]) AS prefix
      FROM unigrams WHERE unigram_count > 0)
QUALIFY rank_no <= 5
