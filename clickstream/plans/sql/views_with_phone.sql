-- Every view with the phone of each sampled power-user record of its name, NULL when none.
SELECT coalesce(v.user_name, '') AS user_name,
       coalesce(v.estimated_revenue, '') AS estimated_revenue,
       CASE WHEN s.name IS NULL THEN NULL ELSE coalesce(s.phone, '') END AS phone
FROM page_views v
LEFT JOIN power_users_samples s ON coalesce(v.user_name, '') = coalesce(s.name, '')
