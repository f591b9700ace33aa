-- Per client address: views, distinct users, total time.
SELECT coalesce(ip_addr, '') AS ip_addr, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT coalesce(user_name, '')) AS BIGINT) AS distinct_users,
       CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time
FROM page_views
GROUP BY 1
