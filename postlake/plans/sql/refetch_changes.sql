WITH silver AS (SELECT DISTINCT * FROM bronze_posts), g AS (
  SELECT search_tag, post_id, count(*) AS versions, min(like_count) AS min_likes, max(like_count) AS max_likes
  FROM silver WHERE post_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE min_likes IS NOT NULL AND max_likes IS NOT NULL AND min_likes <> max_likes
