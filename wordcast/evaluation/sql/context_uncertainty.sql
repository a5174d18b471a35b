SELECT w1, w2, count(*) AS n_next, sum(probability) AS mass, max(s) AS best_share, exp(-sum(s * ln(s))) AS branching
FROM (SELECT *, probability / sum(probability) OVER (PARTITION BY w1, w2) AS s FROM ranked) GROUP BY ALL
