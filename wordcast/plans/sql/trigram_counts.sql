SELECT w1, w2, w3, n3 FROM trigrams
