WITH runs AS (
  SELECT n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
  FROM (SELECT w, unnest([2, 3, 4, 5]) AS n FROM passage_words)),
sequences AS (
  SELECT n, array_to_string(run[1:-2], ' ') AS history, run[-1] AS word, count(*) AS ngram_count
  FROM runs WHERE NOT list_has_any(run, (SELECT coalesce(list(word), []) FROM stop_words)) GROUP BY ALL)
SELECT *, ngram_count / history_count AS probability
FROM (SELECT *, (sum(ngram_count) OVER (PARTITION BY history))::BIGINT AS history_count FROM sequences)
WHERE ngram_count >= 2
