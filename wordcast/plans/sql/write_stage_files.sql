SELECT DISTINCT 'total' AS folder, 'total words:' || chr(9) || c0 AS line FROM model
UNION ALL
SELECT 'context', concat_ws(' ', w1, w2, w3) || chr(9) || concat_ws(', ', c1, c2, n3) FROM model
UNION ALL
SELECT 'target', concat_ws(' ', w1, w2, w3) || chr(9) || concat_ws(', ', c0, n1, n2, n3) FROM model
