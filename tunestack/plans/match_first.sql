WITH s AS {{dim_songs}}, a AS {{dim_artists}},
c AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id FROM s JOIN a ON s.artist_id = a.artist_id
      GROUP BY s.title, a.name, s.duration),
b AS (SELECT c.title, c.name, c.duration, c.song_id, s.artist_id FROM c JOIN s ON c.song_id = s.song_id)
SELECT p.log_file, p.session_id, p.item_in_session, p.ts, p.user_id, p.song, p.artist, p.length, b.song_id, b.artist_id
FROM {{_play_rows}} p
LEFT JOIN b ON p.song = b.title AND p.artist = b.name AND TRY_CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,5)) = b.duration
