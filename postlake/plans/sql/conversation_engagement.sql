WITH peaks AS (SELECT id, coalesce(max(likeCount), 0) AS peak FROM post_archive GROUP BY id),
members AS (SELECT conversationId, id, bool_or(inReplyToTweetId IS NOT NULL) AS reply FROM post_archive
            WHERE conversationId IS NOT NULL GROUP BY 1, 2)
SELECT m.conversationId, count(*) AS posts, count(*) FILTER (WHERE m.reply) AS replies, CAST(sum(p.peak) AS BIGINT) AS likes
FROM members m JOIN peaks p ON m.id = p.id GROUP BY m.conversationId
