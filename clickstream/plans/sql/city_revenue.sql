-- Matched (view, record) pairs and their revenue per state and city of the records.
SELECT coalesce(u.state, '') AS state, coalesce(u.city, '') AS city,
       CAST(count(*) AS BIGINT) AS pairs,
       sum(coalesce(CAST(nullif(v.estimated_revenue, '') AS DOUBLE), 0.0)) AS revenue
FROM page_views v
JOIN users u ON coalesce(v.user_name, '') = coalesce(u.name, '')
GROUP BY 1, 2
