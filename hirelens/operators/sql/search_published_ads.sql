WITH docs AS (
  SELECT row_number() OVER () AS doc, job_id,
         regexp_extract_all(lower(nfc_normalize(coalesce(title, '') || ' ' || coalesce(description, ''))), '[\p{L}\p{N}]+') AS words
  FROM job_ads WHERE job_id IS NOT NULL
), size AS (
  SELECT count(*) AS docs, avg(len(words)) AS mean_length FROM docs
), postings AS (
  SELECT doc, job_id, length, word, count(*) AS f
  FROM (SELECT doc, job_id, len(words) AS length, unnest(words) AS word FROM docs) GROUP BY ALL
), holders AS (
  SELECT word, count(*) AS n FROM postings GROUP BY word
), asked AS (
  SELECT term_id, term, coalesce(hit_limit, 100) AS hit_limit, len(words) AS n_words, unnest(words) AS word
  FROM (SELECT *, list_distinct(regexp_extract_all(lower(nfc_normalize(term)), '[\p{L}\p{N}]+')) AS words FROM search_terms WHERE active)
), scored AS (
  SELECT term_id, term, hit_limit, n_words, doc, job_id, count(*) AS matched,
         sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
  FROM asked JOIN postings USING (word) JOIN holders USING (word), size GROUP BY ALL
), best AS (
  SELECT term_id, term, hit_limit, job_id, round(max(score), 6) AS score FROM scored WHERE matched = n_words GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term_id ORDER BY score DESC, job_id) AS INTEGER) AS ad_rank FROM best
)
SELECT term_id, term, ad_rank, job_id, score FROM ranked WHERE ad_rank <= hit_limit
