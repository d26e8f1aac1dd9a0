WITH d AS (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts, sessionId, itemInSession, level FROM listen_log),
l AS (SELECT user_id, ts, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS rn
      FROM d WHERE user_id IS NOT NULL)
SELECT user_id, ts AS changed_at, prev AS from_level, level AS to_level
FROM l WHERE rn > 1 AND level IS DISTINCT FROM prev
