-- Per link target (value of key b, later key winning): appearances and distinct viewing users.
WITH v AS (
  SELECT coalesce(user_name, '') AS user_name, rtrim(coalesce(page_links, ''), chr(2)) AS links
  FROM page_views
), maps AS (
  SELECT user_name, unnest(string_split(links, chr(2))) AS m FROM v WHERE links <> ''
), targets AS (
  SELECT user_name,
         list_filter(list_transform(string_split(rtrim(m, chr(3)), chr(3)),
                                    lambda e: string_split(rtrim(e, chr(4)), chr(4))),
                     lambda p: p[1] = 'b')[-1][2] AS target
  FROM maps
)
SELECT target, CAST(count(*) AS BIGINT) AS link_count, CAST(count(DISTINCT user_name) AS BIGINT) AS distinct_users
FROM targets
WHERE target IS NOT NULL
GROUP BY target
