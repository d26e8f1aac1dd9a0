SELECT user_id, month, count(*) AS plays,
       CAST(coalesce(sum(TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(30,10))), 0) AS DOUBLE) AS seconds
FROM (
  SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, length
  FROM (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts ORDER BY length NULLS LAST) AS rn
      FROM listen_log WHERE page = 'NextSong') WHERE rn = 1)
) WHERE user_id IS NOT NULL
GROUP BY user_id, month
