WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT search_tag, CASE WHEN starts_with(upper(replace(source_label, 'ß', 'ss')), 'TWITTER') THEN 'TWITTER' WHEN starts_with(upper(replace(source_label, 'ß', 'ss')), 'TWEETDECK') THEN 'TWEETDECK' WHEN starts_with(upper(replace(source_label, 'ß', 'ss')), 'FS POSTER') THEN 'FS POSTER' ELSE upper(replace(source_label, 'ß', 'ss')) END AS source_family, count(*) AS post_count, CAST(sum(retweet_count) AS BIGINT) AS retweet_count, CAST(sum(like_count) AS BIGINT) AS like_count FROM silver GROUP BY 1, 2
