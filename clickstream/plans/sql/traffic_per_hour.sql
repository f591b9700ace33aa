-- Per hour of the day: views, distinct users, revenue; blank seconds left out.
SELECT CAST(CAST(day_second AS INTEGER) // 3600 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT coalesce(user_name, '')) AS BIGINT) AS distinct_users,
       sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS revenue
FROM page_views
WHERE coalesce(day_second, '') <> ''
GROUP BY 1
