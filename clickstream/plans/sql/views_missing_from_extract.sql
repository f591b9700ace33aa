-- Page views whose exact row is not in the sorted extract, repeats kept.
SELECT coalesce(v.user_name, '') AS user_name,
       coalesce(v.action, '') AS action,
       coalesce(v.timespent, '') AS timespent,
       coalesce(v.query_term, '') AS query_term,
       coalesce(v.ip_addr, '') AS ip_addr,
       coalesce(v.day_second, '') AS day_second,
       coalesce(v.estimated_revenue, '') AS estimated_revenue,
       coalesce(v.page_info, '') AS page_info,
       coalesce(v.page_links, '') AS page_links
FROM page_views v
WHERE NOT EXISTS (
    SELECT 1 FROM page_views_sorted s
    WHERE coalesce(s.user_name, '') = coalesce(v.user_name, '')
      AND coalesce(s.action, '') = coalesce(v.action, '')
      AND coalesce(s.timespent, '') = coalesce(v.timespent, '')
      AND coalesce(s.query_term, '') = coalesce(v.query_term, '')
      AND coalesce(s.ip_addr, '') = coalesce(v.ip_addr, '')
      AND coalesce(s.day_second, '') = coalesce(v.day_second, '')
      AND coalesce(s.estimated_revenue, '') = coalesce(v.estimated_revenue, '')
      AND coalesce(s.page_info, '') = coalesce(v.page_info, '')
      AND coalesce(s.page_links, '') = coalesce(v.page_links, ''))
