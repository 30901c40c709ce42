WITH silver AS (SELECT DISTINCT * FROM bronze_posts) SELECT username, count(DISTINCT display_name) AS display_names,
  max(followers_count) AS followers_count, max(friends_count) AS friends_count
FROM silver WHERE username IS NOT NULL GROUP BY username
