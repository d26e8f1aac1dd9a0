WITH f AS {{fact_songplays}}, s AS {{dim_songs}}, a AS {{dim_artists}},
target AS (SELECT min(session_id) AS sid FROM f WHERE song_id IS NOT NULL)
SELECT f.songplay_id, f.start_time, a.name AS artist_name, s.title, s.duration
FROM f JOIN target ON f.session_id = target.sid
JOIN s ON f.song_id = s.song_id JOIN a ON f.artist_id = a.artist_id
ORDER BY f.start_time, f.songplay_id
