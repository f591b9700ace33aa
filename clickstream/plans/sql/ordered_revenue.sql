-- Per user of the stored-sorted views, total revenue (blank 0).
SELECT coalesce(user_name, '') AS user_name,
       sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS revenue
FROM page_views_sorted
GROUP BY 1
