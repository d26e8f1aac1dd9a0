WITH pairs AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
         strftime(make_timestamp(ts * 1000), '%Y-%m') AS activity_month
  FROM listen_log WHERE page = 'NextSong'),
p AS (SELECT * FROM pairs WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(activity_month) AS cohort_month FROM p GROUP BY user_id)
SELECT c.cohort_month, p.activity_month, count(*) AS users
FROM p JOIN c USING (user_id) GROUP BY c.cohort_month, p.activity_month
