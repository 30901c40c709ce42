WITH pt AS (SELECT DISTINCT post_id, lower(h) AS t FROM bronze_posts, unnest(hashtags) AS u(h)
  WHERE post_id IS NOT NULL AND h IS NOT NULL AND h <> '')
SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS posts FROM pt a JOIN pt b ON a.post_id = b.post_id AND a.t < b.t GROUP BY 1, 2
