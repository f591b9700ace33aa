-- Largest revenue per user over views with a non-empty user and query term.
SELECT coalesce(user_name, '') AS user_name,
       max(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS max_revenue
FROM page_views
WHERE coalesce(user_name, '') <> '' AND coalesce(query_term, '') <> ''
GROUP BY 1
