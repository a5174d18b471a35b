WITH hits AS (
  SELECT *, count(*) OVER (PARTITION BY line_id) = 1 AS sole
  FROM (SELECT DISTINCT line_id, match_count, unnest(w) AS word FROM grams) JOIN stop_words USING (word))
SELECT word, count(line_id) AS n_lines, coalesce(sum(match_count), 0)::BIGINT AS match_total,
       count(*) FILTER (sole) AS n_sole_lines,
       coalesce(sum(match_count) FILTER (sole), 0)::BIGINT AS sole_match_total
FROM stop_words LEFT JOIN hits USING (word) GROUP BY ALL
