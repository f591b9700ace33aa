-- Page views with numeric fields typed, blank as zero.
SELECT coalesce(user_name, '') AS user_name,
       coalesce(CAST(nullif(action, '') AS INTEGER), 0) AS action,
       coalesce(CAST(nullif(timespent, '') AS INTEGER), 0) AS timespent,
       coalesce(query_term, '') AS query_term, coalesce(ip_addr, '') AS ip_addr,
       coalesce(CAST(nullif(day_second, '') AS INTEGER), 0) AS day_second,
       coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS estimated_revenue
FROM page_views
