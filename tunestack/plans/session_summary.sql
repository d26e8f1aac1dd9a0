SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL THEN [song, artist] END) AS distinct_songs
FROM (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, sessionId AS session_id, ts, page, song, artist FROM (SELECT DISTINCT * FROM listen_log))
WHERE user_id IS NOT NULL
GROUP BY user_id, session_id
