-- Sessions of known users per address: a new session starts after more than 1800 idle seconds.
WITH t AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(ip_addr, '') AS ip_addr,
         CAST(day_second AS INTEGER) AS s,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS rev
  FROM page_views
  WHERE coalesce(user_name, '') <> '' AND coalesce(day_second, '') <> ''
), marked AS (
  SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 1800 THEN 1 ELSE 0 END AS new_session
  FROM t WINDOW w AS (PARTITION BY user_name, ip_addr ORDER BY s)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_name, ip_addr ORDER BY s, new_session DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT user_name, ip_addr, CAST(min(s) AS INTEGER) AS session_start, CAST(max(s) AS INTEGER) AS session_end,
       CAST(count(*) AS BIGINT) AS views, sum(rev) AS revenue
FROM numbered
GROUP BY user_name, ip_addr, session
