WITH d AS (SELECT search_tag, count(*) AS n FROM (SELECT DISTINCT * FROM bronze_posts) GROUP BY search_tag)
SELECT b.search_tag, count(*) AS "rows",
  count(*) FILTER (WHERE post_id IS NULL) AS null_post_id,
  count(*) FILTER (WHERE year IS NULL OR month IS NULL OR day IS NULL) AS null_date_parts,
  count(*) FILTER (WHERE like_count IS NULL) AS null_like_count,
  count(*) FILTER (WHERE retweet_count IS NULL) AS null_retweet_count,
  count(*) FILTER (WHERE username IS NULL) AS null_author,
  count(*) - any_value(d.n) AS exact_repeats
FROM bronze_posts b JOIN d ON b.search_tag = d.search_tag
GROUP BY b.search_tag
