WITH objects AS (
  SELECT run_id, CAST(line AS JSON) AS j FROM landing_lines WHERE coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
), seen AS (
  SELECT CAST(j -> '$.id' AS BIGINT) AS id, CAST(j -> '$.likeCount' AS BIGINT) AS likes, epoch_us(r.run_at) - epoch_us(try_strptime(j ->> '$.date', '%Y-%m-%dT%H:%M:%S%z')) AS age
  FROM objects JOIN fetch_runs r USING (run_id)
  WHERE json_type(j -> '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(j -> '$.likeCount') IN ('BIGINT', 'UBIGINT')
), ages AS (
  SELECT id, CAST(age // 86400000000 AS INTEGER) AS age_days, max(likes) AS likes FROM seen WHERE age >= 0 GROUP BY ALL
), peaks AS (
  SELECT *, max(likes) OVER (PARTITION BY id) AS peak, count(*) OVER (PARTITION BY id) AS n FROM ages
)
SELECT age_days, count(*) AS posts, avg(likes / peak) AS mean_peak_share FROM peaks WHERE peak > 0 AND n > 1 GROUP BY age_days
