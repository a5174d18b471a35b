SELECT w1, w2, w3, sum(match_count)::BIGINT AS n3, max(delivery_no) AS last_delivery
FROM all_kept GROUP BY ALL
