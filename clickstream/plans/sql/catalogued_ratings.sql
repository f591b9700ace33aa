-- Every rating paired with its catalogued track title.
SELECT r.track_id, r.rating, t.title FROM ratings r JOIN tracks t ON r.track_id = t.track_id
