WITH line_counts AS (
  SELECT run_id, count(*) AS n FROM landing_lines WHERE NOT regexp_full_match(line, '\s*') GROUP BY run_id), flagged AS (
  SELECT r.*, row_number() OVER (PARTITION BY search_tag, since_date, until_date, lang, max_rows, mode
                                 ORDER BY run_at, run_id) > 1 AS rerun
  FROM fetch_runs r
)
SELECT f.search_tag, count(*) AS runs, count(*) FILTER (WHERE rerun) AS reruns,
  min(since_date) AS first_since, max(until_date) AS last_until,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS lines
FROM flagged f LEFT JOIN line_counts c ON f.run_id = c.run_id
GROUP BY f.search_tag
