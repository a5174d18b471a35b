WITH word_debuts AS (
  SELECT min(pub_year) AS debut FROM (SELECT unnest(w) AS word, pub_year FROM dated) GROUP BY word),
trigram_debuts AS (SELECT min(pub_year) AS debut FROM dated GROUP BY w1, w2, w3)
SELECT pub_year,
       (SELECT count(*) FROM word_debuts WHERE debut = pub_year) AS new_words,
       (SELECT count(*) FROM trigram_debuts WHERE debut = pub_year) AS new_trigrams,
       (SELECT count(*) FROM word_debuts WHERE debut <= pub_year) AS total_words,
       (SELECT count(*) FROM trigram_debuts WHERE debut <= pub_year) AS total_trigrams
FROM (SELECT DISTINCT pub_year FROM dated)
