WITH line_counts AS (
  SELECT run_id, count(*) AS n FROM landing_lines WHERE NOT regexp_full_match(line, '\s*') GROUP BY run_id)
SELECT r.search_tag, r.since_date, r.until_date,
  strftime(timezone('UTC', r.run_at), '%Y_%m_%d-%I:%M:%S_%p') AS run_stamp,
  CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM fetch_runs r LEFT JOIN line_counts c ON r.run_id = c.run_id
WHERE coalesce(regexp_full_match(r.search_tag, '[\p{L}\p{Nd}_]+'), false)
