WITH p AS (SELECT search_tag, post_id, max(like_count) AS peak_likes FROM bronze_posts
  WHERE post_id IS NOT NULL AND like_count IS NOT NULL GROUP BY 1, 2),
r AS (SELECT search_tag, CAST(row_number() OVER (PARTITION BY search_tag ORDER BY peak_likes DESC, post_id ASC) AS INTEGER) AS rank,
  post_id, peak_likes FROM p)
SELECT * FROM r WHERE rank <= 10
