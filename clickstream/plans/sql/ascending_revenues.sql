-- Each user's view revenues as an ascending list, repeats kept.
SELECT coalesce(user_name, '') AS user_name,
       list(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)
            ORDER BY coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS revenues
FROM page_views
GROUP BY 1
