SELECT w1, w2, w3,
       if(count(fresh) OVER context > 0 AND count(saved) OVER context > 0,
          0.7 * coalesce(fresh, 0) + 0.3 * coalesce(saved, 0), coalesce(fresh, saved)) AS probability,
       CASE WHEN saved IS NULL THEN 'fresh' WHEN fresh IS NULL THEN 'saved' ELSE 'both' END AS origin
FROM (SELECT w1, w2, w3, f.probability AS fresh, s.probability AS saved
      FROM ranked f FULL JOIN saved_model s USING (w1, w2, w3))
WINDOW context AS (PARTITION BY w1, w2)
