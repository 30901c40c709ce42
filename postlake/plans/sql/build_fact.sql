WITH silver AS (SELECT DISTINCT * FROM bronze_posts) SELECT CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, search_tag, username, source_label, text, location,
  retweet_count, like_count, 1 AS post_count, CASE WHEN retweet_count > 0 THEN 'RETWEET' ELSE 'NORMAL' END AS retweet_class
FROM silver
