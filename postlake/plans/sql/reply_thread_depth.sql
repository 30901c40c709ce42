WITH RECURSIVE nodes AS (
  SELECT id, min(inReplyToTweetId) AS parent FROM post_archive GROUP BY id
), links AS (
  SELECT n.id, CASE WHEN p.id IS NOT NULL THEN n.parent END AS parent FROM nodes n LEFT JOIN nodes p ON n.parent = p.id
), total AS (SELECT count(*) AS n FROM links),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.cur
  WHERE l.parent IS NOT NULL AND w.depth <= (SELECT n FROM total)
), ends AS (
  SELECT w.id, w.cur, w.depth FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NULL
)
SELECT l.id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth FROM links l LEFT JOIN ends e ON l.id = e.id
