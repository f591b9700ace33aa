-- Mean rating per catalogued track with its title, highest first.
SELECT t.track_id, t.title, avg(r.rating) AS avg_rating
FROM ratings r JOIN tracks t ON r.track_id = t.track_id
GROUP BY t.track_id, t.title
ORDER BY avg_rating DESC NULLS LAST, t.track_id
