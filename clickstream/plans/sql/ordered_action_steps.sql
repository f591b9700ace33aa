WITH v AS (SELECT DISTINCT user_name u, action a, CAST(day_second AS INT) s FROM page_views
           WHERE coalesce(user_name, '') <> '' AND coalesce(day_second, '') <> ''),
s1 AS (SELECT u, min(s) t1 FROM v WHERE a = '1' GROUP BY u),
s2 AS (SELECT s1.u, t1, min(s) t2 FROM s1 LEFT JOIN v ON v.u = s1.u AND a = '2' AND s > t1 GROUP BY ALL),
s3 AS (SELECT s2.u, t1, t2, min(s) t3 FROM s2 LEFT JOIN v ON v.u = s2.u AND a = '3' AND s > t2 GROUP BY ALL),
s4 AS (SELECT s3.u, t1, t2, t3, min(s) t4 FROM s3 LEFT JOIN v ON v.u = s3.u AND a = '4' AND s > t3 GROUP BY ALL),
s5 AS (SELECT s4.u, t1, t2, t3, t4, min(s) t5 FROM s4 LEFT JOIN v ON v.u = s4.u AND a = '5' AND s > t4 GROUP BY ALL)
SELECT u AS user_name, CASE WHEN t5 IS NOT NULL THEN 5 WHEN t4 IS NOT NULL THEN 4 WHEN t3 IS NOT NULL THEN 3
                            WHEN t2 IS NOT NULL THEN 2 ELSE 1 END AS steps,
       t1 AS first_second, coalesce(t5, t4, t3, t2, t1) AS last_second FROM s5
