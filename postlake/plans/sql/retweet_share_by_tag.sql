WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT search_tag, count(*) AS post_count, count(*) FILTER (WHERE retweet_count > 0) AS retweeted,
  (count(*) FILTER (WHERE retweet_count > 0)) / count(*) AS share
FROM silver GROUP BY search_tag
