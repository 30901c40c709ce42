SELECT id, date, rawContent, lang, hashtags, replyCount, retweetCount, likeCount, quoteCount, conversationId, inReplyToTweetId, sourceLabel, "user", CAST(row_number() OVER (ORDER BY try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') DESC NULLS LAST, id DESC NULLS LAST, likeCount DESC NULLS LAST, retweetCount DESC NULLS LAST, replyCount DESC NULLS LAST, quoteCount DESC NULLS LAST, date DESC NULLS LAST, rawContent DESC NULLS LAST, lang DESC NULLS LAST, hashtags DESC NULLS LAST, conversationId DESC NULLS LAST, inReplyToTweetId DESC NULLS LAST, sourceLabel DESC NULLS LAST, "user" DESC NULLS LAST) AS INTEGER) AS rank FROM post_archive ORDER BY rank LIMIT 1000
