WITH pieces AS (
  SELECT DISTINCT search_tag, post_id, unnest(string_split_regex(text, '[\s\p{Z}\x0B\x{85}]+')) AS piece FROM bronze_posts WHERE post_id IS NOT NULL AND text IS NOT NULL
), words AS (
  SELECT DISTINCT search_tag, post_id, lower(word) AS word
  FROM (SELECT search_tag, post_id, unnest(regexp_extract_all(piece, '[\p{L}\p{M}]+')) AS word FROM pieces WHERE NOT regexp_matches(piece, '^(#|@|http)'))
  WHERE regexp_matches(word, '^\p{L}')
), counts AS (
  SELECT search_tag, word, count(*) AS posts FROM words GROUP BY ALL
), weighed AS (
  SELECT *, posts * ln((SELECT count(DISTINCT search_tag) FROM bronze_posts WHERE post_id IS NOT NULL AND text IS NOT NULL) / count(*) OVER (PARTITION BY word)) AS weight FROM counts
)
SELECT search_tag, CAST(row_number() OVER (PARTITION BY search_tag ORDER BY weight DESC, word) AS INTEGER) AS rank, word, posts, weight
FROM weighed WHERE weight > 0 QUALIFY rank <= 30
