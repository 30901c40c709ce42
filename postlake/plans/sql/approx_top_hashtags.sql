WITH pt AS (SELECT DISTINCT post_id, lower(h) AS t FROM bronze_posts, unnest(hashtags) AS u(h)
  WHERE post_id IS NOT NULL AND h IS NOT NULL), n AS (SELECT count(DISTINCT post_id) AS n FROM bronze_posts WHERE post_id IS NOT NULL)
SELECT t AS hashtag, CAST(count(*) AS DOUBLE) AS posts_estimate FROM pt GROUP BY t HAVING count(*) >= 0.01 * (SELECT n FROM n)
