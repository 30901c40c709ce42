SELECT username, list_sort(list(DISTINCT display_name)) AS display_names, count(DISTINCT display_name) AS name_count
FROM bronze_posts WHERE username IS NOT NULL AND display_name IS NOT NULL GROUP BY username HAVING count(DISTINCT display_name) >= 2
