SELECT coalesce(query_term, '') AS query_term, count(*) AS priced_views, median(CAST(estimated_revenue AS DOUBLE)) AS median_revenue
FROM page_views WHERE coalesce(estimated_revenue, '') <> '' GROUP BY 1
