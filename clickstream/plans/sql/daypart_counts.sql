-- Per user, a sparse map of morning / afternoon view counts (blank second counts as 0).
WITH labelled AS (
  SELECT coalesce(user_name, '') AS user_name,
         CASE WHEN coalesce(CAST(nullif(day_second, '') AS INTEGER), 0) < 43200
              THEN 'morning' ELSE 'afternoon' END AS label
  FROM page_views
), counted AS (
  SELECT user_name, label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY 1, 2
)
SELECT user_name,
       map_from_entries(list({'key': label, 'value': n} ORDER BY label)) AS counts
FROM counted
GROUP BY 1
