-- Distinct page-view rows, NULL read as blank.
SELECT DISTINCT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       coalesce(timespent, '') AS timespent, coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr, coalesce(day_second, '') AS day_second,
       coalesce(estimated_revenue, '') AS estimated_revenue,
       coalesce(page_info, '') AS page_info, coalesce(page_links, '') AS page_links
FROM page_views
