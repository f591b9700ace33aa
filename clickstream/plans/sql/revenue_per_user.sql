-- Revenue per registered user over the inner join of views and user records.
SELECT coalesce(v.user_name, '') AS user_name,
       sum(coalesce(CAST(nullif(v.estimated_revenue, '') AS DOUBLE), 0.0)) AS revenue
FROM page_views v
JOIN users u ON coalesce(v.user_name, '') = coalesce(u.name, '')
GROUP BY 1
