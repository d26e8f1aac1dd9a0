WITH p AS (SELECT DISTINCT sessionId AS session_id, ts FROM listen_log WHERE page = 'NextSong'),
k AS (SELECT session_id, ts, strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time_s FROM p),
h AS (SELECT *, md5(CAST(session_id AS VARCHAR) || start_time_s) AS playid FROM k)
SELECT session_id, ts, start_time_s, playid, count(*) OVER (PARTITION BY playid) AS plays_with_same_id FROM h
