-- Total time spent, and total revenue divided by the number of views with non-zero revenue.
WITH t AS (
  SELECT coalesce(CAST(nullif(timespent, '') AS BIGINT), 0) AS ts,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS rev
  FROM page_views
)
SELECT CAST(sum(ts) AS BIGINT) AS total_time,
       CASE WHEN sum(CASE WHEN rev <> 0 THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE sum(rev) / sum(CASE WHEN rev <> 0 THEN 1 ELSE 0 END) END AS avg_revenue
FROM t
