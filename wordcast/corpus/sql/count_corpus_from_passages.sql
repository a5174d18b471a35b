SELECT w1, w2, w3, pub_year, count(*) AS match_count, count(DISTINCT volume_id) AS volume_count
FROM tokens WHERE w1 IS NOT NULL GROUP BY ALL
