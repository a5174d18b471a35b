SELECT w1, w2, w3, n3, probability FROM model_with_additions
