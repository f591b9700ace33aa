-- All views ordered by term, revenue highest first (blank last), time as a number (blank first).
SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       CAST(nullif(timespent, '') AS INTEGER) AS timespent, coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr, coalesce(day_second, '') AS day_second,
       CAST(nullif(estimated_revenue, '') AS DOUBLE) AS estimated_revenue,
       coalesce(page_info, '') AS page_info, coalesce(page_links, '') AS page_links
FROM page_views
ORDER BY query_term, estimated_revenue DESC NULLS LAST, timespent ASC NULLS FIRST
