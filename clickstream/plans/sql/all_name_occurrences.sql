-- Every page-view user name and every wide-row first field, repeats kept.
SELECT coalesce(user_name, '') AS user_name FROM page_views
UNION ALL
SELECT split_part(value, chr(1), 1) AS user_name FROM widerow
