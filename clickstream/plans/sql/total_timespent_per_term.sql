-- Total time per query term over anonymous (blank-user) views.
SELECT coalesce(query_term, '') AS query_term,
       CAST(sum(coalesce(CAST(nullif(timespent, '') AS BIGINT), 0)) AS BIGINT) AS total_time
FROM page_views
WHERE coalesce(user_name, '') = ''
GROUP BY 1
