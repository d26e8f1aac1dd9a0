SELECT make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id,
       p.location, p.user_agent, CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
             sessionId AS session_id, ts, level, location, userAgent AS user_agent, song, artist, length
      FROM listen_log WHERE page = 'NextSong') p
JOIN (SELECT title, artist_name, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS dur, song_id, artist_id
      FROM song_catalog) c
  ON p.song = c.title AND p.artist = c.artist_name AND TRY_CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,5)) = c.dur
