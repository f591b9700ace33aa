-- Views, time and revenue of each page-view user without a user record.
SELECT coalesce(user_name, '') AS user_name, CAST(count(*) AS BIGINT) AS views,
       CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time,
       sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS total_revenue
FROM page_views v
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE coalesce(u.name, '') = coalesce(v.user_name, ''))
GROUP BY 1
