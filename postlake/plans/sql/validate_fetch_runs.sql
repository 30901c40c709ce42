SELECT run_id, search_tag, reason FROM (
  SELECT run_id, search_tag,
    CASE WHEN NOT coalesce(regexp_full_match(search_tag, '[\p{L}\p{Nd}_]+'), false) THEN 'bad_tag'
         WHEN try_strptime(since_date, '%Y-%m-%d') IS NULL OR NOT regexp_full_match(since_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_since'
         WHEN mode = 'search' AND (until_date IS NULL OR try_strptime(until_date, '%Y-%m-%d') IS NULL OR NOT regexp_full_match(until_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) THEN 'bad_until'
         WHEN until_date IS NOT NULL AND NOT coalesce(TRY_CAST(until_date AS DATE) > TRY_CAST(since_date AS DATE), false) THEN 'empty_window'
         WHEN max_rows < 0 THEN 'bad_cap'
    END AS reason
  FROM fetch_runs) WHERE reason IS NOT NULL
