SELECT * FROM post_archive WHERE coalesce(len(list_filter(hashtags, lambda h: lower(h) = lower('marolada'))) > 0, false) AND CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) >= DATE '2025-03-01'
