-- The twenty non-blank terms with the highest total revenue, ties by term.
WITH t AS (
  SELECT query_term, sum(coalesce(CAST(nullif(estimated_revenue, '') AS DOUBLE), 0.0)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS views
  FROM page_views WHERE coalesce(query_term, '') <> '' GROUP BY query_term
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, query_term) AS INTEGER) AS rank,
       query_term, total_revenue, views
FROM t
ORDER BY rank
LIMIT 20
