WITH c AS (SELECT user_id, min(ts) AS cancelled_at FROM (
             SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts FROM listen_log WHERE page = 'Cancellation Confirmation')
           WHERE user_id IS NOT NULL GROUP BY user_id),
lv AS (SELECT c.user_id, min(l.level) AS level FROM c
       JOIN (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts, level FROM listen_log WHERE page = 'Cancellation Confirmation') l
         ON l.user_id = c.user_id AND l.ts = c.cancelled_at GROUP BY c.user_id),
p AS (SELECT DISTINCT userId, sessionId, itemInSession, ts FROM listen_log WHERE page = 'NextSong'),
b AS (SELECT c.user_id, count(*) AS n FROM c
      JOIN (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts FROM p) q ON q.user_id = c.user_id AND q.ts < c.cancelled_at
      GROUP BY c.user_id)
SELECT c.user_id, c.cancelled_at, coalesce(b.n, 0) AS plays_before, lv.level
FROM c LEFT JOIN b ON c.user_id = b.user_id LEFT JOIN lv ON c.user_id = lv.user_id
