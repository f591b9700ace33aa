-- All views ordered by term, numeric revenue (blank 0), then time spent as text.
SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       coalesce(timespent, '') AS timespent, coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr, coalesce(day_second, '') AS day_second,
       coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS estimated_revenue,
       coalesce(page_info, '') AS page_info, coalesce(page_links, '') AS page_links
FROM page_views
ORDER BY query_term, estimated_revenue, timespent
