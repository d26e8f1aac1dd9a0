SELECT title, artist_name, dur, song_id, artist_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY title, artist_name, dur
                               ORDER BY song_id NULLS LAST, artist_id NULLS LAST) AS rn
  FROM (
    SELECT title, artist_name, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS dur, song_id, artist_id
    FROM song_catalog
  ) WHERE title IS NOT NULL AND artist_name IS NOT NULL AND dur IS NOT NULL
) WHERE rn = 1
