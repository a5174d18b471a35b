SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY probability DESC, w3)::INTEGER AS rank_no,
       w3 AS word, probability
FROM requests JOIN saved_model USING (w1, w2)
WHERE starts_with(w3, prefix)
QUALIFY rank_no <= 3
