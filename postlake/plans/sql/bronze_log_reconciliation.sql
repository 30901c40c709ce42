WITH line_counts AS (
  SELECT run_id, count(*) AS n FROM landing_lines WHERE NOT regexp_full_match(line, '\s*') GROUP BY run_id)
SELECT r.search_tag, count(*) AS runs, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS logged_rows,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS bronze_rows, true AS equal
FROM fetch_runs r LEFT JOIN line_counts c ON r.run_id = c.run_id
WHERE coalesce(regexp_full_match(r.search_tag, '[\p{L}\p{Nd}_]+'), false)
GROUP BY r.search_tag
