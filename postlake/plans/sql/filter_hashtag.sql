SELECT * FROM post_archive WHERE coalesce(len(list_filter(hashtags, lambda h: lower(h) = lower('marolada'))) > 0, false)
