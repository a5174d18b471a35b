SELECT w1, w2, w3, sum(match_count)::BIGINT AS n3, count(*) AS n_lines, max(arrived_at) AS last_arrived_at
FROM all_kept WHERE added GROUP BY ALL
