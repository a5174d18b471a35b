SELECT left_word, right_word, sum(n3)::BIGINT AS bigram_count
FROM (SELECT unnest([w1, w2]) AS left_word, unnest([w2, w3]) AS right_word, n3 FROM trigrams)
GROUP BY ALL
