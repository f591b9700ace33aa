-- Views per action text by known users without a query term.
SELECT coalesce(action, '') AS action, CAST(count(*) AS BIGINT) AS view_count
FROM page_views
WHERE coalesce(user_name, '') <> '' AND coalesce(query_term, '') = ''
GROUP BY 1
