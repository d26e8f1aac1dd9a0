WITH f AS {{fact_songplays}}, s AS {{dim_songs}}, a AS {{dim_artists}}, u AS {{dim_users}}
SELECT f.songplay_id, f.start_time, f.user_id, u.first_name, u.last_name, s.title, s.duration, a.name AS artist_name
FROM f JOIN u ON f.user_id = u.user_id JOIN s ON f.song_id = s.song_id JOIN a ON f.artist_id = a.artist_id
