SELECT DISTINCT song_file, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM song_catalog WHERE rec_no = 1
