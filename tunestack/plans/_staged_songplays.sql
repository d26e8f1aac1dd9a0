SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       CASE WHEN regexp_full_match(trim(p.userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(p.userId) AS INTEGER) END AS user_id,
       p.level, c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name
 AND TRY_CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,5)) = TRY_CAST(CAST(c.duration AS VARCHAR) AS DECIMAL(18,5))
WHERE p.page = 'NextSong'
