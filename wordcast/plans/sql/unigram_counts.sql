SELECT word, unigram_count FROM unigrams
