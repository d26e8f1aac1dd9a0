SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts
                               ORDER BY level NULLS LAST, artist NULLS LAST, length NULLS LAST, song NULLS LAST) AS rn
  FROM listen_log WHERE page = 'NextSong'
) WHERE rn = 1
