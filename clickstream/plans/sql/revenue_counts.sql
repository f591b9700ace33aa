-- Each user's distinct view revenues with their number of copies.
SELECT coalesce(user_name, '') AS user_name,
       coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0) AS revenue,
       count(*) AS copies
FROM page_views
GROUP BY ALL
