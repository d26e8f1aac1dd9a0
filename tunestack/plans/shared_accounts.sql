WITH p AS (
  SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, sessionId, ts * 100 AS a,
         ts * 100 + CAST(max(TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5))) * 100000 AS BIGINT) AS b
  FROM listen_log WHERE page = 'NextSong' GROUP BY userId, sessionId, itemInSession, ts),
r AS (SELECT * FROM p WHERE b > a AND user_id IS NOT NULL),
-- Between two neighbouring starts or stops of a user nothing changes.
cuts AS (SELECT user_id, a AS t FROM r UNION SELECT user_id, b FROM r),
spans AS (SELECT user_id, t AS a, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS b FROM cuts),
shared AS (
  SELECT s.user_id, s.a, s.b, list(DISTINCT r.sessionId) AS sessions
  FROM spans s JOIN r ON r.user_id = s.user_id AND r.a <= s.a AND r.b > s.a
  GROUP BY ALL HAVING count(DISTINCT r.sessionId) > 1)
SELECT user_id, make_timestamp(min(a) * 10) AS first_shared_at, CAST(sum(b - a) AS DOUBLE) / 100000 AS shared_seconds,
       CAST(len(list_distinct(flatten(list(sessions)))) AS BIGINT) AS sessions
FROM shared GROUP BY user_id
