SELECT w1, w2, rank_no, w3, probability FROM ranked WHERE rank_no <= 5
