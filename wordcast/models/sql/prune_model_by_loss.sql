WITH counts AS (SELECT 0 AS grp, * FROM seen3)
SELECT w1, w2, w3, probability, n3 * ln(probability / (k2 * (n2 / c1) + (1 - k2) * (n1 / c0))) AS loss
FROM $scored
QUALIFY row_number() OVER (ORDER BY loss DESC, w1, w2, w3) <= ceil(count(*) OVER () / 2)
