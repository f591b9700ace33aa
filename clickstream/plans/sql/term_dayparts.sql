-- Per query term, morning and afternoon views; blank seconds count in neither.
SELECT coalesce(query_term, '') AS query_term,
       CAST(sum(CASE WHEN CAST(nullif(day_second, '') AS INTEGER) < 43200 THEN 1 ELSE 0 END) AS BIGINT) AS morning,
       CAST(sum(CASE WHEN CAST(nullif(day_second, '') AS INTEGER) >= 43200 THEN 1 ELSE 0 END) AS BIGINT) AS afternoon
FROM page_views
GROUP BY 1
