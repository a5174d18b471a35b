WITH joined AS (
  SELECT w1, w2, w3,
         unnest([if(c.side IS NULL, 'no_context', NULL), if(t.side IS NULL, 'no_target', NULL),
                 if(c.n_variants > 1, 'context_conflict', NULL), if(t.n_variants > 1, 'target_conflict', NULL),
                 if(c.n3 <> t.n3, 'n3_differs', NULL)]) AS fault
  FROM (FROM saved_stats WHERE side = 'context') c
  FULL JOIN (FROM saved_stats WHERE side = 'target') t USING (w1, w2, w3))
SELECT * FROM joined WHERE fault IS NOT NULL
UNION ALL
SELECT w1, w2, w3, 'impossible_counts' FROM joined_saved_stats
WHERE NOT (0 < n3 AND n3 <= c2 AND c2 <= c1 AND c1 <= c0 AND n3 <= n2 AND n2 <= n1 AND n2 <= c1)
