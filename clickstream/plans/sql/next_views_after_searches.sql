-- Each search with the same user's earliest view one second to half an hour later.
WITH v AS (SELECT user_name, coalesce(query_term, '') AS query_term, CAST(day_second AS INT) AS s FROM page_views
           WHERE coalesce(user_name, '') <> '' AND coalesce(day_second, '') <> ''),
n AS (SELECT a.user_name, a.s, min(b.s) AS next_second
      FROM (SELECT DISTINCT user_name, s FROM v) a LEFT JOIN v b ON b.user_name = a.user_name AND b.s > a.s AND b.s <= a.s + 1800
      GROUP BY ALL)
SELECT v.user_name, v.query_term, v.s AS day_second, n.next_second
FROM v JOIN n ON n.user_name = v.user_name AND n.s = v.s WHERE v.query_term <> ''
