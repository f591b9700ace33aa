-- Activity per user name without regard to case and surrounding spaces.
SELECT lower(trim(coalesce(user_name, ''), ' ')) AS handle,
       count(DISTINCT coalesce(user_name, '')) AS spellings, count(*) AS views,
       sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0)) AS revenue,
       lower(trim(coalesce(user_name, ''), ' ')) IN
           (SELECT lower(trim(coalesce(name, ''), ' ')) FROM users) AS registered
FROM page_views GROUP BY 1
