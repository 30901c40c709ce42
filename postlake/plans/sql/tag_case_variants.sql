WITH raw AS (SELECT search_tag, count(*) AS n FROM bronze_posts GROUP BY search_tag)
SELECT lower(regexp_replace(regexp_replace(search_tag, '^\s+|\s+$', '', 'g'), '^#', '')) AS normalized_tag,
  list_sort(list(search_tag)) AS variants, CAST(sum(n) AS BIGINT) AS "rows"
FROM raw GROUP BY 1 HAVING count(*) >= 2
