-- The fourteen-field grouping over single page views, whose second view is blank.
SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
       coalesce(CAST(nullif(timespent, '') AS DOUBLE), 0) AS timespent, coalesce(query_term, '') AS query_term,
       coalesce(ip_addr, '') AS ip_addr, coalesce(day_second, '') AS day_second,
       coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0) AS estimated_revenue,
       '' AS user_name_1, '' AS action_1, 0.0::DOUBLE AS timespent_1, '' AS query_term_1, '' AS ip_addr_1,
       '' AS day_second_1, 0.0::DOUBLE AS estimated_revenue_1,
       sum(coalesce(CAST(nullif(v.timespent, '') AS DOUBLE), 0)) AS total_time, 0.0::DOUBLE AS total_time_1,
       avg(coalesce(CAST(nullif(v.estimated_revenue, '') AS DOUBLE), 0)) AS avg_revenue, 0.0::DOUBLE AS avg_revenue_1
FROM page_views_sorted v GROUP BY ALL
