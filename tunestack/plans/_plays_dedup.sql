SELECT user_id, session_id, item_in_session, ts, level, location, user_agent, song, artist, length
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY user_id, session_id, item_in_session, ts
      ORDER BY level NULLS LAST, location NULLS LAST, user_agent NULLS LAST,
               song NULLS LAST, artist NULLS LAST, length NULLS LAST) AS rn
  FROM (
    SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
           sessionId AS session_id, itemInSession AS item_in_session, ts, level, location,
           userAgent AS user_agent, song, artist, length
    FROM listen_log WHERE page = 'NextSong'
  )
) WHERE rn = 1
