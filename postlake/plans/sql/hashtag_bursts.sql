WITH t AS (
  SELECT post_id, CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS post_day, lower(h) AS hashtag
  FROM bronze_posts, unnest(hashtags) AS u(h) WHERE post_id IS NOT NULL AND h IS NOT NULL
), d AS (
  SELECT hashtag, post_day, count(DISTINCT post_id) AS posts FROM t WHERE post_day IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT a.hashtag, a.post_day, a.posts, coalesce(sum(b.posts), 0) / 28.0 AS usual_posts
  FROM d a LEFT JOIN d b ON a.hashtag = b.hashtag AND b.post_day BETWEEN a.post_day - 28 AND a.post_day - 1 WHERE a.posts >= 10 GROUP BY ALL
)
SELECT hashtag, post_day, posts, CAST(usual_posts AS DOUBLE) AS usual_posts FROM usual WHERE posts >= 3 * usual_posts
