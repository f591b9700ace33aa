-- Views and revenue per search term, carried forward to the same user's later views without a term.
WITH v AS (SELECT coalesce(user_name, '') AS u, coalesce(query_term, '') AS t,
                  CAST(nullif(day_second, '') AS INT) AS s,
                  coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0) AS r
           FROM page_views),
     searched AS (SELECT u, s, min(t) AS led FROM v WHERE t <> '' AND u <> '' AND s IS NOT NULL GROUP BY u, s),
     credited AS (
         SELECT t, t AS c, r FROM v WHERE t <> '' OR u = '' OR s IS NULL
         UNION ALL
         SELECT v.t, coalesce(searched.led, '') AS c, v.r
         FROM (SELECT * FROM v WHERE t = '' AND u <> '' AND s IS NOT NULL) v
         ASOF LEFT JOIN searched ON v.u = searched.u AND v.s >= searched.s)
SELECT c AS query_term, count(*) FILTER (WHERE t = c) AS direct_views,
       count(*) FILTER (WHERE t <> c) AS carried_views, sum(r) AS revenue
FROM credited GROUP BY c
