-- Wide rows with both time and both revenue fields as doubles (blank 0.0), the rest as text.
SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       coalesce(CAST(nullif(timespent, '') AS DOUBLE), 0.0) AS timespent,
       coalesce(query_term, '') AS query_term, coalesce(ip_addr, '') AS ip_addr,
       coalesce(day_second, '') AS day_second,
       coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS estimated_revenue,
       coalesce(page_info, '') AS page_info, coalesce(page_links, '') AS page_links,
       coalesce(user_name_1, '') AS user_name_1, coalesce(action_1, '') AS action_1,
       coalesce(CAST(nullif(timespent_1, '') AS DOUBLE), 0.0) AS timespent_1,
       coalesce(query_term_1, '') AS query_term_1, coalesce(ip_addr_1, '') AS ip_addr_1,
       coalesce(day_second_1, '') AS day_second_1,
       coalesce(CAST(nullif(estimated_revenue_1, '') AS DOUBLE), 0.0) AS estimated_revenue_1,
       coalesce(page_info_1, '') AS page_info_1, coalesce(page_links_1, '') AS page_links_1
FROM widegroupbydata
