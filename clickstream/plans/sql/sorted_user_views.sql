-- Every stored-sorted view paired with every sorted user record of the same name.
SELECT coalesce(v.user_name, '') AS user_name,
       coalesce(v.estimated_revenue, '') AS estimated_revenue,
       coalesce(u.name, '') AS name
FROM page_views_sorted v
JOIN users_sorted u ON coalesce(v.user_name, '') = coalesce(u.name, '')
