-- Page-view user names that match no user record, once each.
SELECT DISTINCT coalesce(v.user_name, '') AS user_name
FROM page_views v
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE coalesce(u.name, '') = coalesce(v.user_name, ''))
