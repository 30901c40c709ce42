WITH matches AS (
  SELECT r.run_id, r.search_tag, r.run_at, CASE WHEN r.max_rows > 0 THEN r.max_rows END AS cap, a.*
  FROM fetch_runs r JOIN post_archive a
    ON coalesce(len(list_filter(a.hashtags, lambda h: lower(h) = lower(r.search_tag))) > 0, false)
  WHERE coalesce(regexp_full_match(r.search_tag, '[\p{L}\p{Nd}_]+'), false)
    AND CAST(CASE WHEN regexp_full_match(substr(a.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(a.date, 1, 10), '%Y-%m-%d') END AS DATE) >= TRY_CAST(r.since_date AS DATE)
    AND (r.mode <> 'search' OR (CAST(CASE WHEN regexp_full_match(substr(a.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(a.date, 1, 10), '%Y-%m-%d') END AS DATE) < TRY_CAST(r.until_date AS DATE) AND a.lang = r.lang))
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') DESC NULLS LAST, id DESC NULLS LAST, likeCount DESC NULLS LAST, retweetCount DESC NULLS LAST, replyCount DESC NULLS LAST, quoteCount DESC NULLS LAST, date DESC NULLS LAST, rawContent DESC NULLS LAST, lang DESC NULLS LAST, hashtags DESC NULLS LAST, conversationId DESC NULLS LAST, inReplyToTweetId DESC NULLS LAST, sourceLabel DESC NULLS LAST, "user" DESC NULLS LAST) AS INTEGER) AS rank FROM matches
), latest AS (
  SELECT search_tag, arg_max(run_id, (run_at, run_id)) AS run_id
  FROM fetch_runs WHERE coalesce(regexp_full_match(search_tag, '[\p{L}\p{Nd}_]+'), false) GROUP BY search_tag
)
SELECT k.search_tag, k.run_id, k.id, k.date, k.likeCount
FROM ranked k JOIN latest l ON k.run_id = l.run_id
WHERE k.cap IS NULL OR k.rank <= k.cap
