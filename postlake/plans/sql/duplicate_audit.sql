WITH g AS (SELECT *, count(*) AS n FROM bronze_posts GROUP BY ALL)
SELECT search_tag, year, month, day, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows, sum(n) > count(*) AS has_duplicates
FROM g GROUP BY search_tag, year, month, day
