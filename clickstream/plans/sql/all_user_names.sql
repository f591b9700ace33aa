-- Distinct names among page-view users and first fields of wide rows.
SELECT coalesce(user_name, '') AS user_name FROM page_views
UNION
SELECT split_part(value, chr(1), 1) AS user_name FROM widerow
