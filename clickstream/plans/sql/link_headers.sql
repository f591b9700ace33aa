-- One row per link map of each view: page_info key a for action "1", else the link's key b.
-- Maps are decoded by the log rules: trailing separators ignored, later repeated keys win.
WITH v AS (
  SELECT coalesce(user_name, '') AS user_name, coalesce(action, '') AS action,
         regexp_replace(coalesce(page_info, ''), chr(3) || '+$', '') AS info,
         regexp_replace(coalesce(page_links, ''), chr(2) || '+$', '') AS links
  FROM page_views
), links AS (
  SELECT user_name, action, info, unnest(string_split(links, chr(2))) AS link
  FROM v WHERE links <> ''
), lookups AS (
  SELECT user_name, action,
         list_filter(list_transform(string_split(regexp_replace(info, chr(3) || '+$', ''), chr(3)),
                                    lambda e: string_split(regexp_replace(e, chr(4) || '+$', ''), chr(4))),
                     lambda p: p[1] = 'a') AS a_entries,
         list_filter(list_transform(string_split(regexp_replace(link, chr(3) || '+$', ''), chr(3)),
                                    lambda e: string_split(regexp_replace(e, chr(4) || '+$', ''), chr(4))),
                     lambda p: p[1] = 'b') AS b_entries
  FROM links
)
SELECT user_name, action,
       CASE WHEN action = '1' THEN a_entries[-1][2] ELSE b_entries[-1][2] END AS header
FROM lookups
