WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT search_tag, CASE WHEN retweet_count > 0 THEN 'RETWEET' ELSE 'NORMAL' END AS retweet_class,
  count(*) AS post_count, CAST(sum(like_count) AS BIGINT) AS like_count, avg(like_count) AS avg_likes
FROM silver GROUP BY 1, 2
