-- Per user, morning and afternoon view counts as columns; blank seconds count in neither.
SELECT coalesce(user_name, '') AS user_name,
       CAST(sum(CASE WHEN CAST(nullif(day_second, '') AS INTEGER) < 43200 THEN 1 ELSE 0 END) AS BIGINT) AS morning,
       CAST(sum(CASE WHEN CAST(nullif(day_second, '') AS INTEGER) >= 43200 THEN 1 ELSE 0 END) AS BIGINT) AS afternoon
FROM page_views
GROUP BY 1
