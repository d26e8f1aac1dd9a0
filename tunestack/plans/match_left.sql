SELECT p.log_file, p.session_id, p.item_in_session, p.ts, p.user_id, p.song, p.artist, p.length, c.song_id, c.artist_id
FROM {{_play_rows}} p
LEFT JOIN (SELECT title, artist_name, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS dur, song_id, artist_id
           FROM song_catalog) c
  ON p.song = c.title AND p.artist = c.artist_name AND TRY_CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,5)) = c.dur
