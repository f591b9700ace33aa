-- User records as six text columns, NULL as blank.
SELECT coalesce(name, '') AS name, coalesce(phone, '') AS phone, coalesce(address, '') AS address,
       coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zip, '') AS zip
FROM users
