-- Raw page-view lines split on U+0001 into nine text fields; missing fields blank.
WITH s AS (SELECT string_split(value, chr(1)) AS f FROM page_view_lines)
SELECT coalesce(f[1], '') AS user_name, coalesce(f[2], '') AS action, coalesce(f[3], '') AS timespent,
       coalesce(f[4], '') AS query_term, coalesce(f[5], '') AS ip_addr, coalesce(f[6], '') AS day_second,
       coalesce(f[7], '') AS estimated_revenue, coalesce(f[8], '') AS page_info, coalesce(f[9], '') AS page_links
FROM s
