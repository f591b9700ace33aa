-- Total time spent and the mean of the stated (non-blank) revenues.
SELECT CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time,
       avg(CAST(nullif(estimated_revenue, '') AS DOUBLE)) AS avg_revenue
FROM page_views
