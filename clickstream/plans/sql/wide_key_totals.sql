-- Wide rows grouped by fourteen scalar fields: both times summed, both revenues averaged.
WITH w AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
         coalesce(CAST(nullif(timespent, '') AS DOUBLE), 0.0) AS timespent,
         coalesce(query_term, '') AS query_term, coalesce(ip_addr, '') AS ip_addr,
         coalesce(day_second, '') AS day_second,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS estimated_revenue,
         coalesce(user_name_1, '') AS user_name_1, coalesce(action_1, '') AS action_1,
         coalesce(CAST(nullif(timespent_1, '') AS DOUBLE), 0.0) AS timespent_1,
         coalesce(query_term_1, '') AS query_term_1, coalesce(ip_addr_1, '') AS ip_addr_1,
         coalesce(day_second_1, '') AS day_second_1,
         coalesce(CAST(nullif(estimated_revenue_1, '') AS DOUBLE), 0.0) AS estimated_revenue_1
  FROM widegroupbydata
)
SELECT user_name, action, timespent, query_term, ip_addr, day_second, estimated_revenue,
       user_name_1, action_1, timespent_1, query_term_1, ip_addr_1, day_second_1, estimated_revenue_1,
       sum(timespent) AS total_time, sum(timespent_1) AS total_time_1,
       avg(estimated_revenue) AS avg_revenue, avg(estimated_revenue_1) AS avg_revenue_1
FROM w
GROUP BY ALL
