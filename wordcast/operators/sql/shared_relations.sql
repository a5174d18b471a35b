-- Relations that the statements of all jobs may use.
WITH
all_lines AS (
  SELECT false AS added, line_id, NULL::INTEGER AS delivery_no, NULL::TIMESTAMPTZ AS arrived_at,
         subcorpus, line
  FROM corpus_lines
  UNION ALL
  SELECT DISTINCT true, line_id, delivery_no, arrived_at, subcorpus, line FROM corpus_additions),
all_records AS (
  SELECT * EXCLUDE (f), f[1] AS ngram, len(f)::INTEGER AS n_fields,
         regexp_extract_all(f[1], '[^\x09-\x0D ]+') AS w,
         if(regexp_full_match(f[2], '[0-9]{4}'), TRY_CAST(f[2] AS INTEGER), NULL) AS pub_year,
         if(regexp_full_match(f[3], '[+-]?[0-9]+'), TRY_CAST(f[3] AS INTEGER), NULL)::BIGINT
           AS match_count,
         if(regexp_full_match(f[4], '[+-]?[0-9]+'), TRY_CAST(f[4] AS INTEGER), NULL)::BIGINT
           AS volume_count
  FROM (SELECT *, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
        FROM all_lines)),
all_grams AS (
  SELECT *, w[1] AS w1, w[2] AS w2, w[3] AS w3
  FROM all_records WHERE n_fields >= 4 AND match_count IS NOT NULL AND len(w) = 3),
all_kept AS (
  SELECT * FROM all_grams
  WHERE w1 NOT IN (FROM stop_words) AND w2 NOT IN (FROM stop_words) AND w3 NOT IN (FROM stop_words)),
records AS (FROM all_records WHERE NOT added),
grams AS (FROM all_grams WHERE NOT added),
kept AS (FROM all_kept WHERE NOT added),
dated AS (SELECT *, pub_year // 10 * 10 AS decade FROM kept WHERE match_count > 0 AND pub_year IS NOT NULL),

trigrams AS (SELECT w1, w2, w3, sum(match_count)::BIGINT AS n3 FROM kept GROUP BY ALL),
unigrams AS (
  SELECT word, sum(n3)::BIGINT AS unigram_count
  FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM trigrams) GROUP BY ALL),
model AS (WITH counts AS (SELECT 0 AS grp, * FROM trigrams) FROM $scored),
sorted_model AS (
  SELECT *, row_number() OVER (ORDER BY w1, w2, probability DESC NULLS LAST, w3) - 1 AS pos FROM model),
ranked AS (
  SELECT w1, w2, w3, probability,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY probability DESC, w3)::INTEGER AS rank_no
  FROM model WHERE probability > 0),
best AS (SELECT w1, w2, w3 AS best_word, probability FROM ranked WHERE rank_no = 1),
model_with_additions AS (
  WITH counts AS (SELECT 0 AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3 FROM all_kept GROUP BY ALL)
  FROM $scored),

-- The counts of the trigrams whose sum is above zero.
seen3 AS (FROM trigrams WHERE n3 > 0),
seen2 AS (
  SELECT a, b, sum(n3)::BIGINT AS n2
  FROM (SELECT unnest([w1, w2]) AS a, unnest([w2, w3]) AS b, n3 FROM seen3) GROUP BY ALL),
seen1 AS (
  SELECT word, sum(n3)::BIGINT AS n1 FROM (SELECT unnest([w1, w2, w3]) AS word, n3 FROM seen3) GROUP BY ALL),

stats_lines AS (
  SELECT if(len(v) = 3, 'context', 'target') AS side, w[1] AS w1, w[2] AS w2, w[3] AS w3, v
  FROM (SELECT regexp_extract_all(split_part(line, chr(9), 1), '[^\x09-\x0D ]+') AS w,
               [if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), TRY_CAST(trim(x, ' ') AS BIGINT), NULL)
                FOR x IN string_split(substr(line, strpos(line, chr(9)) + 1), ',')] AS v
        FROM stage_lines WHERE contains(line, chr(9)))
  WHERE len(w) = 3 AND len(v) IN (3, 4) AND list_count(v) = len(v)),
saved_stats AS (
  SELECT side, w1, w2, w3,
         if(side = 'target', v[1], NULL) AS c0,
         if(side = 'context', v[1], NULL) AS c1, if(side = 'context', v[2], NULL) AS c2,
         if(side = 'target', v[2], NULL) AS n1, if(side = 'target', v[3], NULL) AS n2,
         v[-1] AS n3, n_lines, n_variants
  FROM (SELECT side, w1, w2, w3, max(v) AS v, count(*) AS n_lines, count(DISTINCT v) AS n_variants
        FROM stats_lines GROUP BY ALL)),
joined_saved_stats AS (
  SELECT w1, w2, w3, t.n1, t.n2, c.n3, t.c0, c.c1, c.c2
  FROM saved_stats c JOIN saved_stats t USING (w1, w2, w3) WHERE c.side = 'context' AND t.side = 'target'),

saved_rows AS (
  SELECT w[1] AS w1, w[2] AS w2, w[3] AS w3,
         if(regexp_full_match(w[-1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(w[-1] AS DOUBLE)), TRY_CAST(w[-1] AS DOUBLE), NULL) AS probability
  FROM (SELECT regexp_extract_all(line, '[^\x09-\x0D ]+') AS w FROM model_lines) WHERE len(w) >= 4),
saved_model AS (
  SELECT w1, w2, w3, max(probability) AS probability FROM saved_rows WHERE probability > 0 GROUP BY ALL),

passage_words AS (SELECT *, regexp_extract_all(body, '[^\x09-\x0D ]+') AS w FROM passages),
-- Each word of a passage as w3, with the two before it where there are any.
tokens AS (
  SELECT * EXCLUDE (place), (place - 1)::INTEGER AS word_no,
         lag(w3, 2) OVER reading AS w1, lag(w3) OVER reading AS w2
  FROM (SELECT passage_id, volume_id, pub_year, subcorpus,
               generate_subscripts(w, 1) AS place, unnest(w) AS w3
        FROM passage_words)
  WINDOW reading AS (PARTITION BY passage_id ORDER BY place)),
tests AS (
  SELECT * FROM tokens
  WHERE w1 IS NOT NULL
    AND w1 NOT IN (FROM stop_words) AND w2 NOT IN (FROM stop_words) AND w3 NOT IN (FROM stop_words)),
test_estimates AS (
  SELECT passage_id, subcorpus, coalesce(n3, 0) AS n3, coalesce(ending.n2, 0) AS n2,
         coalesce(n3 / beginning.n2, 0) AS e3, coalesce(ending.n2 / middle.n1, 0) AS e2,
         coalesce(final.n1 / (SELECT sum(n1) FROM seen1), 0) AS e1
  FROM tests LEFT JOIN seen3 USING (w1, w2, w3)
  LEFT JOIN seen2 beginning ON beginning.a = w1 AND beginning.b = w2
  LEFT JOIN seen2 ending ON ending.a = w2 AND ending.b = w3
  LEFT JOIN seen1 middle ON middle.word = w2
  LEFT JOIN seen1 final ON final.word = w3),

requests AS (
  SELECT request_id, user_id, typed_at, w[-2] AS w1, w[-1] AS w2,
         coalesce(typed_prefix, '') AS prefix, chosen_word
  FROM (SELECT DISTINCT *, regexp_extract_all(left_text, '[^\x09-\x0D ]+') AS w FROM typing_log)),
request_answers AS (
  SELECT request_id,
         coalesce((list(w3 ORDER BY rank_no) FILTER (w3 IS NOT NULL))[1:3], []) AS suggestions,
         max(probability) AS best_probability
  FROM requests r LEFT JOIN ranked m ON m.w1 = r.w1 AND m.w2 = r.w2 AND starts_with(w3, prefix)
  GROUP BY ALL)
