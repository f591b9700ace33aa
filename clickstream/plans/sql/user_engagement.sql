-- Per page-view user: views, distinct non-empty terms, time, revenue, day parts, registration.
WITH v AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(query_term, '') AS query_term,
         coalesce(CAST(nullif(timespent, '') AS BIGINT), 0) AS ts,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS rev,
         CAST(nullif(day_second, '') AS INTEGER) AS ds
  FROM page_views
)
SELECT user_name,
       CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT nullif(query_term, '')) AS BIGINT) AS distinct_terms,
       CAST(sum(ts) AS BIGINT) AS total_time,
       sum(rev) AS total_revenue,
       CAST(sum(CASE WHEN ds < 43200 THEN 1 ELSE 0 END) AS BIGINT) AS morning_views,
       CAST(sum(CASE WHEN ds >= 43200 THEN 1 ELSE 0 END) AS BIGINT) AS afternoon_views,
       user_name IN (SELECT coalesce(name, '') FROM users) AS registered
FROM v
GROUP BY user_name
