WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT search_tag, CASE WHEN TRY_CAST(substr(posted_at_raw, 12, 2) AS INTEGER) BETWEEN 0 AND 23
                        THEN TRY_CAST(substr(posted_at_raw, 12, 2) AS INTEGER) END AS hour,
  count(*) AS post_count, CAST(sum(like_count) AS BIGINT) AS like_count
FROM silver GROUP BY 1, 2
