WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT post_id, count(*) AS observations, count(DISTINCT search_tag) AS search_tags,
  max(like_count) AS peak_like_count, max(retweet_count) AS peak_retweet_count, min(CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP)) AS post_day
FROM silver WHERE post_id IS NOT NULL GROUP BY post_id
