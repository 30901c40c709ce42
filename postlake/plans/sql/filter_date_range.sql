SELECT * FROM post_archive WHERE CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) >= DATE '2024-12-01' AND CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) < DATE '2025-01-01'
