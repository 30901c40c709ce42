SELECT username, count(DISTINCT post_id) AS posts, min(CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP)) AS first_day,
  max(CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP)) AS last_day, count(DISTINCT CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP)) AS active_days,
  count(DISTINCT search_tag) AS search_tags
FROM bronze_posts WHERE username IS NOT NULL GROUP BY username
