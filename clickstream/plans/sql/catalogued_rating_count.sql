-- Number of (rating, track) pairs with equal track id.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM ratings r JOIN tracks t ON r.track_id = t.track_id
