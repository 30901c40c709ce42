WITH silver AS (SELECT DISTINCT * FROM bronze_posts), c AS (SELECT search_tag, lang, count(*) AS post_count FROM silver GROUP BY 1, 2)
SELECT search_tag, lang, post_count, post_count / sum(post_count) OVER (PARTITION BY search_tag) AS share FROM c
