-- Per query term: views, distinct users, total, mean and highest revenue.
WITH v AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(query_term, '') AS query_term,
         coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0) AS rev
  FROM page_views
)
SELECT query_term, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users,
       sum(rev) AS total_revenue, sum(rev) / count(*) AS avg_revenue, max(rev) AS max_revenue
FROM v
GROUP BY query_term
