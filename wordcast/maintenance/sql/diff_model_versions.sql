SELECT w1, w2, count(*) FILTER (s.probability IS NULL) AS n_added,
       count(*) FILTER (f.probability IS NULL) AS n_removed, count(f.probability + s.probability) AS n_shared,
       sum(abs(coalesce(f.probability, 0) - coalesce(s.probability, 0))) AS moved_mass
FROM ranked f FULL JOIN saved_model s USING (w1, w2, w3) GROUP BY ALL
