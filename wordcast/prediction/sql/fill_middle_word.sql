SELECT w1, w3, row_number() OVER (frame ORDER BY n3 DESC, w2)::INTEGER AS rank_no, w2,
       n3 / sum(n3) OVER frame AS share, count(*) OVER frame AS n_fillers
FROM seen3 WINDOW frame AS (PARTITION BY w1, w3)
QUALIFY rank_no <= 3
