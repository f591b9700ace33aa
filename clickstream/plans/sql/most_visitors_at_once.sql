WITH v AS (SELECT user_name u, CAST(day_second AS INT) s,
                  CAST(day_second AS BIGINT) + coalesce(CAST(nullif(timespent, '') AS BIGINT), 0) e FROM page_views
           WHERE coalesce(user_name, '') <> '' AND coalesce(day_second, '') <> ''),
t AS (SELECT DISTINCT s FROM v UNION SELECT 3600 * range FROM range(24)),
n AS (SELECT t.s, count(DISTINCT u) c FROM t JOIN v ON v.s <= t.s AND t.s < v.e GROUP BY t.s)
SELECT CAST(s // 3600 AS INT) AS hour, max(c) AS visitors, CAST(arg_max(s, c * 100000 - s) AS INT) AS peak_second
FROM n GROUP BY 1
