WITH silver AS (SELECT DISTINCT * FROM bronze_posts), daily AS (
  SELECT search_tag, CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, count(*) AS post_count,
    CAST(coalesce(sum(like_count), 0) AS BIGINT) AS like_count
  FROM silver WHERE CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT search_tag, min(post_day) AS f, max(post_day) AS l FROM daily GROUP BY search_tag),
cal AS (SELECT search_tag, unnest(range(f, l + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS post_day FROM spans)
SELECT c.search_tag, CAST(c.post_day AS TIMESTAMP) AS post_day,
  CAST(coalesce(d.post_count, 0) AS BIGINT) AS post_count, CAST(coalesce(d.like_count, 0) AS BIGINT) AS like_count
FROM cal c LEFT JOIN daily d ON c.search_tag = d.search_tag AND c.post_day = d.post_day
