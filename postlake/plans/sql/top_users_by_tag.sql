WITH silver AS (SELECT DISTINCT * FROM bronze_posts), u AS (SELECT search_tag, username, CAST(coalesce(sum(like_count), 0) AS BIGINT) AS like_count,
  count(*) AS post_count FROM silver WHERE username IS NOT NULL GROUP BY 1, 2),
r AS (SELECT search_tag, CAST(row_number() OVER (PARTITION BY search_tag ORDER BY like_count DESC, username ASC) AS INTEGER) AS rank,
  username, like_count, post_count FROM u)
SELECT * FROM r WHERE rank <= 10
