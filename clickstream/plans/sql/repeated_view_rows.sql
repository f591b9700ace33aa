-- Page-view rows occurring at least twice, with their number of copies.
SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       coalesce(timespent, '') AS timespent, coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr, coalesce(day_second, '') AS day_second,
       coalesce(estimated_revenue, '') AS estimated_revenue,
       coalesce(page_info, '') AS page_info, coalesce(page_links, '') AS page_links,
       CAST(count(*) AS BIGINT) AS copies
FROM page_views
GROUP BY ALL
HAVING count(*) >= 2
