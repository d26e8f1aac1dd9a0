SELECT DISTINCT song_id, title, artist_id, year, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration
FROM song_catalog
