SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) AS latitude,
       TRY_CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) AS longitude
FROM song_catalog
