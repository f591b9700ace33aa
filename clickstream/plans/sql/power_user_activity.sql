-- Views, time spent and revenue of each power-user record's name; zero without views.
WITH per_user AS (
  SELECT coalesce(user_name, '') AS user_name, CAST(count(*) AS BIGINT) AS views,
         CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time,
         sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS total_revenue
  FROM page_views GROUP BY 1
)
SELECT coalesce(p.name, '') AS name, coalesce(p.phone, '') AS phone,
       coalesce(u.views, 0) AS views, coalesce(u.total_time, 0) AS total_time,
       coalesce(u.total_revenue, 0.0) AS total_revenue
FROM power_users p LEFT JOIN per_user u ON coalesce(p.name, '') = u.user_name
