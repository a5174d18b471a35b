SELECT w1, w2, w3, n1, n2, n3, c0, c1, c2, k2, k3, trigram_term, bigram_term, unigram_term FROM model
