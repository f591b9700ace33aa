-- Total time spent per (user, term, address, second-of-day) text key.
SELECT coalesce(user_name, '') AS user_name,
       coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr,
       coalesce(day_second, '') AS day_second,
       CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time
FROM page_views
GROUP BY 1, 2, 3, 4
