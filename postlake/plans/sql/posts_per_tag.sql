SELECT search_tag, count(*) AS post_count FROM bronze_posts GROUP BY search_tag
