WITH silver AS (SELECT DISTINCT * FROM bronze_posts)
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT CAST(CAST(CASE WHEN regexp_full_match(substr(posted_at_raw, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(posted_at_raw, 1, 10), '%Y-%m-%d') END AS DATE) AS TIMESTAMP), year, month, day FROM silver)
UNION ALL SELECT 'dim_user', count(*) FROM (SELECT DISTINCT username, display_name FROM silver)
UNION ALL SELECT 'dim_source', count(*) FROM (SELECT DISTINCT upper(replace(source_label, 'ß', 'ss')) FROM silver)
