SELECT log_file, sessionId AS session_id, itemInSession AS item_in_session, ts,
       CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, song, artist, length
FROM listen_log WHERE page = 'NextSong'
