-- The twenty catalogued tracks with the most rating events, ties by track id.
WITH t AS (
  SELECT r.track_id, k.title, CAST(count(*) AS BIGINT) AS rating_count, avg(r.rating) AS avg_rating
  FROM ratings r JOIN tracks k ON r.track_id = k.track_id
  GROUP BY r.track_id, k.title
)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, track_id) AS INTEGER) AS rank,
       track_id, title, rating_count, avg_rating
FROM t
ORDER BY rank
LIMIT 20
