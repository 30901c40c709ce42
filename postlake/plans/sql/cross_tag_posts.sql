SELECT post_id, list_sort(list(DISTINCT search_tag)) AS search_tags, count(DISTINCT search_tag) AS tag_count
FROM bronze_posts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(DISTINCT search_tag) >= 2
