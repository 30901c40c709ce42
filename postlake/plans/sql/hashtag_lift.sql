WITH p AS (
  SELECT post_id, min(username) AS author, ln(1 + greatest(max(like_count), 0)) AS likes
  FROM bronze_posts WHERE post_id IS NOT NULL GROUP BY 1 HAVING min(username) IS NOT NULL AND max(like_count) IS NOT NULL
), t AS (
  SELECT DISTINCT post_id, lower(h) AS hashtag FROM bronze_posts, unnest(hashtags) AS u(h) WHERE h <> ''
), pairs AS (
  SELECT DISTINCT hashtag, author FROM t JOIN p USING (post_id)
), ratios AS (
  SELECT a.hashtag, a.author, avg(p.likes) FILTER (t.post_id IS NOT NULL) - avg(p.likes) FILTER (t.post_id IS NULL) AS gain
  FROM pairs a JOIN p USING (author) LEFT JOIN t ON t.post_id = p.post_id AND t.hashtag = a.hashtag GROUP BY ALL
)
SELECT hashtag, count(gain) AS authors, exp(avg(gain)) AS lift FROM ratios GROUP BY 1 HAVING count(gain) >= 10
