SELECT word, pub_year, n::BIGINT AS word_count, n / sum(n) OVER (PARTITION BY pub_year) AS share,
       sum(n) OVER (PARTITION BY word ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
         / sum(n) OVER (ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed_share
FROM (SELECT word, pub_year, sum(match_count) AS n
      FROM (SELECT unnest(w) AS word, pub_year, match_count FROM dated) GROUP BY ALL)
