WITH t AS (SELECT post_id, CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, lower(h) AS hashtag
  FROM bronze_posts, unnest(hashtags) AS u(h) WHERE post_id IS NOT NULL AND h IS NOT NULL)
SELECT hashtag, post_day, count(DISTINCT post_id) AS posts FROM t WHERE post_day IS NOT NULL GROUP BY 1, 2
