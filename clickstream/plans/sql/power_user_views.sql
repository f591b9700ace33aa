-- Every view paired with every power-user record of the same name; revenue as text.
SELECT coalesce(v.user_name, '') AS user_name,
       coalesce(v.estimated_revenue, '') AS estimated_revenue,
       coalesce(p.name, '') AS name
FROM page_views v
JOIN power_users p ON coalesce(v.user_name, '') = coalesce(p.name, '')
