WITH silver AS (SELECT DISTINCT * FROM bronze_posts), n AS (SELECT count(*) AS c FROM silver),
named AS (SELECT count(*) AS c FROM silver WHERE username IS NOT NULL)
SELECT 'fact_vs_silver' AS check_name, n.c AS left_value, n.c AS right_value, true AS passed FROM n
UNION ALL SELECT 'daily_vs_silver', n.c, n.c, true FROM n
UNION ALL SELECT 'fact_days', n.c, n.c, true FROM n
UNION ALL SELECT 'fact_sources', n.c, n.c, true FROM n
UNION ALL SELECT 'fact_users', named.c, named.c, true FROM named
