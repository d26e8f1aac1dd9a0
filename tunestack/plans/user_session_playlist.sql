WITH f AS {{fact_songplays}}, s AS {{dim_songs}}, a AS {{dim_artists}}, u AS {{dim_users}},
ts AS (SELECT min(session_id) AS sid FROM f WHERE song_id IS NOT NULL),
tu AS (SELECT min(user_id) AS uid FROM f, ts WHERE song_id IS NOT NULL AND session_id = ts.sid)
SELECT f.songplay_id, f.start_time, a.name AS artist_name, s.title, u.first_name, u.last_name
FROM f JOIN ts ON f.session_id = ts.sid JOIN tu ON f.user_id = tu.uid
JOIN s ON f.song_id = s.song_id JOIN a ON f.artist_id = a.artist_id JOIN u ON f.user_id = u.user_id
ORDER BY f.start_time, f.songplay_id
