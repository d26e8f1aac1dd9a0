SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays, count(DISTINCT nullif(trim(userId), '')) AS listeners,
       coalesce(sum(length), 0) AS seconds
FROM (SELECT userId, sessionId, itemInSession, ts, max(length) AS length FROM listen_log WHERE page = 'NextSong' GROUP BY ALL)
GROUP BY 1
