-- Per user: distinct actions, sum of distinct revenues, truncated mean of distinct times.
WITH t AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS rev,
         coalesce(CAST(nullif(timespent, '') AS BIGINT), 0) AS ts
  FROM page_views_sorted
)
SELECT user_name,
       CAST(count(DISTINCT action) AS BIGINT) AS action_count,
       sum(DISTINCT rev) AS distinct_revenue,
       CAST(trunc(CAST(sum(DISTINCT ts) AS HUGEINT) / count(DISTINCT ts)) AS BIGINT) AS avg_distinct_time
FROM t
GROUP BY 1
