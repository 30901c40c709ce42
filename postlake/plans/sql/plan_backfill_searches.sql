WITH matches AS (
  SELECT r.run_id, r.search_tag, r.run_at, CASE WHEN r.max_rows > 0 THEN r.max_rows END AS cap, a.*
  FROM fetch_runs r JOIN post_archive a
    ON coalesce(len(list_filter(a.hashtags, lambda h: lower(h) = lower(r.search_tag))) > 0, false)
  WHERE coalesce(regexp_full_match(r.search_tag, '[\p{L}\p{Nd}_]+'), false)
    AND CAST(CASE WHEN regexp_full_match(substr(a.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(a.date, 1, 10), '%Y-%m-%d') END AS DATE) >= TRY_CAST(r.since_date AS DATE)
    AND (r.mode <> 'search' OR (CAST(CASE WHEN regexp_full_match(substr(a.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(a.date, 1, 10), '%Y-%m-%d') END AS DATE) < TRY_CAST(r.until_date AS DATE) AND a.lang = r.lang))
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') DESC NULLS LAST, id DESC NULLS LAST, likeCount DESC NULLS LAST, retweetCount DESC NULLS LAST, replyCount DESC NULLS LAST, quoteCount DESC NULLS LAST, date DESC NULLS LAST, rawContent DESC NULLS LAST, lang DESC NULLS LAST, hashtags DESC NULLS LAST, conversationId DESC NULLS LAST, inReplyToTweetId DESC NULLS LAST, sourceLabel DESC NULLS LAST, "user" DESC NULLS LAST) AS INTEGER) AS rank FROM matches
), windows AS (
  SELECT run_id, lower(search_tag) AS tag, TRY_CAST(since_date AS DATE) AS s, TRY_CAST(until_date AS DATE) AS u
  FROM fetch_runs WHERE mode = 'search' AND coalesce(regexp_full_match(search_tag, '[\p{L}\p{Nd}_]+'), false) AND TRY_CAST(since_date AS DATE) < TRY_CAST(until_date AS DATE)
), dropped AS (
  SELECT DISTINCT run_id, CAST(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d') END AS DATE) AS d FROM ranked WHERE rank > cap
), covered AS (
  SELECT tag, d FROM (SELECT run_id, tag, CAST(unnest(generate_series(s, u - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM windows) w ANTI JOIN dropped USING (run_id, d)
), missing AS (
  SELECT tag, d FROM (SELECT tag, CAST(unnest(generate_series(min(s), max(u) - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM windows GROUP BY tag) ANTI JOIN covered USING (tag, d)
)
SELECT tag AS search_tag, min(d) AS since_date, max(d) + 1 AS until_date, CAST(count(*) AS INTEGER) AS days
FROM (SELECT tag, d, d - CAST(row_number() OVER (PARTITION BY tag ORDER BY d) AS INTEGER) AS g FROM missing) GROUP BY tag, g
