WITH d AS (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts FROM (SELECT DISTINCT * FROM listen_log)),
l AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM d WHERE user_id IS NOT NULL),
s AS (SELECT user_id, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 30 * 60000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM l)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events
FROM s GROUP BY user_id, session_no
