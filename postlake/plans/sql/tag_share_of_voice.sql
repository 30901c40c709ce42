WITH silver AS (SELECT DISTINCT * FROM bronze_posts), c AS (
  SELECT CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, search_tag, count(*) AS post_count FROM silver
  WHERE CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2)
SELECT post_day, search_tag, post_count, post_count / sum(post_count) OVER (PARTITION BY post_day) AS share FROM c
