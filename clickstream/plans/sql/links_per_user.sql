-- Links per page-view user: number of maps in each view's link bag, summed per user.
WITH v AS (
  SELECT coalesce(user_name, '') AS user_name,
         regexp_replace(coalesce(page_links, ''), chr(2) || '+$', '') AS links
  FROM page_views
)
SELECT user_name,
       CAST(sum(CASE WHEN links = '' THEN 0 ELSE len(string_split(links, chr(2))) END) AS BIGINT) AS link_count
FROM v
GROUP BY user_name
HAVING sum(CASE WHEN links = '' THEN 0 ELSE len(string_split(links, chr(2))) END) > 0
