WITH RECURSIVE sets AS (
  SELECT list_distinct(list_filter(list_transform(hashtags, lambda h: lower(h)), lambda h: h IS NOT NULL AND h <> '')) AS s FROM bronze_posts
), nodes AS (SELECT DISTINCT unnest(s) AS node FROM sets),
edges AS (
  SELECT DISTINCT a AS src, b AS dst FROM (SELECT unnest(s) AS a, s FROM sets), unnest(s) AS u(b) WHERE a <> b
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS hashtag, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
