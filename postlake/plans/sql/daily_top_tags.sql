WITH silver AS (SELECT DISTINCT * FROM bronze_posts), daily AS (
  SELECT search_tag, CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, count(*) AS post_count,
    CAST(coalesce(sum(like_count), 0) AS BIGINT) AS like_count
  FROM silver WHERE CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2), r AS (
  SELECT post_day, CAST(row_number() OVER (PARTITION BY post_day ORDER BY like_count DESC, search_tag ASC) AS INTEGER) AS rank,
    search_tag, like_count FROM daily)
SELECT * FROM r WHERE rank <= 3
