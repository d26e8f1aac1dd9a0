WITH f AS {{fact_songplays}}, s AS {{dim_songs}}, u AS {{dim_users}},
fs AS (SELECT f.*, s.title FROM f JOIN s ON f.song_id = s.song_id),
t AS (SELECT title FROM fs GROUP BY title ORDER BY count(*) DESC, title LIMIT 1)
SELECT fs.songplay_id, fs.user_id, u.first_name, u.last_name
FROM fs JOIN t ON fs.title = t.title JOIN u ON fs.user_id = u.user_id
