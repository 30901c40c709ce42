WITH silver AS (SELECT DISTINCT * FROM bronze_posts), w AS (
  SELECT search_tag, CAST(date_trunc('week', CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE)) AS DATE) AS week_start,
    CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes
  FROM silver WHERE CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) IS NOT NULL GROUP BY 1, 2)
SELECT a.search_tag, a.week_start, a.likes, CAST(coalesce(b.likes, 0) AS BIGINT) AS prev_likes,
  CAST(a.likes - coalesce(b.likes, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON a.search_tag = b.search_tag AND b.week_start = a.week_start - INTERVAL 7 DAY
