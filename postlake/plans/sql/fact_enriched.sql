WITH silver AS (SELECT DISTINCT * FROM bronze_posts), p AS (SELECT username, max(followers_count) AS f FROM silver WHERE username IS NOT NULL GROUP BY username)
SELECT CAST(CAST(CASE WHEN regexp_full_match(substr(s.posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(s.posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP) AS post_day, s.search_tag, s.username, p.f AS followers_count,
  CASE WHEN starts_with(upper(replace(s.source_label, 'ß', 'ss')), 'TWITTER') THEN 'TWITTER' WHEN starts_with(upper(replace(s.source_label, 'ß', 'ss')), 'TWEETDECK') THEN 'TWEETDECK' WHEN starts_with(upper(replace(s.source_label, 'ß', 'ss')), 'FS POSTER') THEN 'FS POSTER' ELSE upper(replace(s.source_label, 'ß', 'ss')) END AS source_family,
  CASE WHEN s.retweet_count > 0 THEN 'RETWEET' ELSE 'NORMAL' END AS retweet_class, s.like_count
FROM silver s LEFT JOIN p ON s.username = p.username
