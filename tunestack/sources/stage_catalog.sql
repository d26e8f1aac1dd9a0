SELECT num_songs, CASE WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max([k FOR k IN range(1, 257) IF strlen(left(artist_id, k)) <= 256])) END AS artist_id,
       CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max([k FOR k IN range(1, 257) IF strlen(left(artist_name, k)) <= 256])) END AS artist_name,
       CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max([k FOR k IN range(1, 257) IF strlen(left(artist_location, k)) <= 256])) END AS artist_location,
       TRY_CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) AS artist_latitude,
       TRY_CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) AS artist_longitude,
       CASE WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max([k FOR k IN range(1, 257) IF strlen(left(song_id, k)) <= 256])) END AS song_id,
       CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max([k FOR k IN range(1, 257) IF strlen(left(title, k)) <= 256])) END AS title,
       TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration, year
FROM song_catalog
