SELECT DISTINCT search_tag FROM bronze_posts
