WITH objects AS (
  SELECT run_id, search_tag, CAST(line AS JSON) AS j FROM landing_lines WHERE coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
), seen AS (
  SELECT o.search_tag, CAST(j -> '$.id' AS BIGINT) AS id, CAST(j -> '$.likeCount' AS BIGINT) AS likes, epoch_us(r.run_at) AS fetched, epoch_us(try_strptime(j ->> '$.date', '%Y-%m-%dT%H:%M:%S%z')) AS posted
  FROM objects o JOIN fetch_runs r USING (run_id)
  WHERE json_type(j -> '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(j -> '$.likeCount') IN ('BIGINT', 'UBIGINT')
), started AS (
  SELECT *, min(posted) OVER (PARTITION BY search_tag, id) AS start FROM seen WHERE posted IS NOT NULL
), points AS (
  SELECT search_tag, id, start, fetched, max(likes) AS likes FROM started WHERE fetched > start GROUP BY ALL
), spans AS (
  SELECT search_tag, id, coalesce(lag(fetched) OVER w, start) AS a, fetched AS b, likes - coalesce(lag(likes) OVER w, 0) AS gain FROM points WINDOW w AS (PARTITION BY search_tag, id ORDER BY fetched)
), days AS (
  SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS d FROM spans
)
SELECT search_tag, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
  sum(CAST(gain AS DOUBLE) * (least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000)) / (b - a)) AS likes_gained, count(DISTINCT id) AS posts
FROM days GROUP BY ALL
