WITH v AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM post_archive) GROUP BY id)
SELECT a.id, count(*) AS observations, any_value(v.n) AS distinct_versions, max(likeCount) AS peak_likes,
  max(retweetCount) AS peak_retweets, max(replyCount) AS peak_replies, max(quoteCount) AS peak_quotes,
  min(a."user".username) AS username
FROM post_archive a JOIN v ON a.id = v.id GROUP BY a.id
