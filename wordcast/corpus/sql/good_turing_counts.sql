WITH types AS (
  SELECT n, r, count(*) AS n_types
  FROM (SELECT 1 AS n, n1 AS r FROM seen1 UNION ALL SELECT 2, n2 FROM seen2 UNION ALL SELECT 3, n3 FROM seen3)
  GROUP BY ALL)
SELECT t.n, t.r, t.n_types, (t.r + 1) * above.n_types / t.n_types AS adjusted_count,
       t.r * t.n_types / sum(t.r * t.n_types) OVER (PARTITION BY t.n) AS mass_share
FROM types t LEFT JOIN types above ON above.n = t.n AND above.r = t.r + 1
