SELECT DISTINCT * FROM bronze_posts
