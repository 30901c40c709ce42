WITH silver AS (SELECT DISTINCT * FROM bronze_posts),
a AS (
  SELECT search_tag, username, CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes
  FROM silver WHERE username IS NOT NULL GROUP BY search_tag, username
)
SELECT search_tag, count(*) AS authors, CAST(sum(likes) AS BIGINT) AS like_count, max(likes) AS top_author_likes,
  CASE WHEN sum(likes) > 0 THEN max(likes) / sum(likes) END AS top_author_share
FROM a GROUP BY search_tag
