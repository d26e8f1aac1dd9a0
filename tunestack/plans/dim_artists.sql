SELECT artist_id, artist_name AS name, artist_location AS location,
       TRY_CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,5)) AS latitude,
       TRY_CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,5)) AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
      ORDER BY length(artist_name), artist_location NULLS LAST, artist_latitude NULLS LAST,
               artist_longitude NULLS LAST, artist_name) AS rn
  FROM song_catalog
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    AND NOT (contains(artist_name, 'feat.') AND ends_with(artist_name, 'featuring'))
) WHERE rn = 1
