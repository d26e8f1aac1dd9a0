SELECT make_timestamp((ts // 3600000) * 3600000000) AS hour_start, count(*) AS plays,
       count(DISTINCT nullif(trim(userId), '')) AS listeners
FROM (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong')
GROUP BY 1
