-- Rated track ids missing from the catalogue, with rating counts and means.
SELECT r.track_id, CAST(count(*) AS BIGINT) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = r.track_id)
GROUP BY r.track_id
