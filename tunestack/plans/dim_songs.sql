SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
      ORDER BY duration NULLS LAST, title NULLS LAST, artist_id NULLS LAST, year NULLS LAST) AS rn
  FROM (
    SELECT song_id, title, artist_id, year, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration
    FROM song_catalog WHERE song_id IS NOT NULL
  )
) WHERE rn = 1
