WITH lines AS (
  SELECT run_id, regexp_full_match(line, '\s*') AS blank, coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS obj,
         CASE WHEN coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) THEN CAST(line AS JSON) END AS j
  FROM landing_lines
), posts AS (
  SELECT l.run_id, l.blank, NOT l.blank AND NOT l.obj AS malformed, NOT l.blank AND l.obj AS post,
    CAST(CASE WHEN regexp_full_match(substr((l.j ->> '$.date'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr((l.j ->> '$.date'), 1, 10), '%Y-%m-%d') END AS DATE) AS d, l.j ->> '$.lang' AS plang,
    TRY_CAST(l.j -> '$.hashtags' AS VARCHAR[]) AS tags
  FROM lines l
)
SELECT r.run_id,
  count(p.run_id) AS lines,
  count(*) FILTER (WHERE p.blank) AS blank_lines,
  count(*) FILTER (WHERE p.malformed) AS malformed_lines,
  count(*) FILTER (WHERE p.post) AS posts,
  count(*) FILTER (WHERE p.post AND p.d IS NULL) AS bad_date,
  count(*) FILTER (WHERE p.post AND p.d IS NOT NULL AND (p.d < TRY_CAST(r.since_date AS DATE)
      OR (r.until_date IS NOT NULL AND p.d >= TRY_CAST(r.until_date AS DATE)))) AS out_of_window,
  count(*) FILTER (WHERE p.post AND r.lang IS NOT NULL AND NOT coalesce(p.plang = r.lang, false)) AS other_lang,
  count(*) FILTER (WHERE p.post AND NOT coalesce(len(list_filter(p.tags, lambda h: lower(h) =
      lower(regexp_replace(regexp_replace(r.search_tag, '^\s+|\s+$', '', 'g'), '^#', '')))) > 0, false)) AS no_tag
FROM fetch_runs r LEFT JOIN posts p ON r.run_id = p.run_id
GROUP BY r.run_id
