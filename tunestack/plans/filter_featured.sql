SELECT song_file, rec_no, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_catalog
WHERE artist_name IS NOT NULL AND NOT (contains(artist_name, 'feat.') AND ends_with(artist_name, 'featuring'))
