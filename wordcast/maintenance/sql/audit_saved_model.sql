SELECT * FROM (
  SELECT w1, w2, w3,
         unnest([if(bool_or(probability IS NULL), 'undefined', NULL),
                 if(bool_or(probability <= 0 OR probability > 1), 'out_of_range', NULL),
                 if(count(*) > 1, 'repeated', NULL),
                 if(count(DISTINCT probability) > 1, 'conflicting', NULL)]) AS fault,
         count(*) AS n_lines
  FROM saved_rows GROUP BY w1, w2, w3)
WHERE fault IS NOT NULL
