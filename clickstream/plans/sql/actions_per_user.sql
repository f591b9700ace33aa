-- Distinct action texts per page-view user.
SELECT coalesce(user_name, '') AS user_name,
       CAST(count(DISTINCT coalesce(action, '')) AS BIGINT) AS action_count
FROM page_views
GROUP BY 1
