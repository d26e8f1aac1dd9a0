WITH u AS (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
                  ts, page, level FROM listen_log),
v AS (SELECT user_id, min(ts) AS viewed_at FROM u WHERE user_id IS NOT NULL AND page = 'Upgrade' AND level = 'free' GROUP BY user_id),
s AS (SELECT v.user_id, min(u.ts) AS submitted_at FROM v JOIN u ON u.user_id = v.user_id AND u.page = 'Submit Upgrade' AND u.ts > v.viewed_at
      GROUP BY v.user_id),
p AS (SELECT DISTINCT s.user_id FROM s JOIN u ON u.user_id = s.user_id AND u.page = 'NextSong' AND u.level = 'paid' AND u.ts > s.submitted_at)
SELECT strftime(make_timestamp(v.viewed_at * 1000), '%Y-%m') AS month, count(*) AS viewed, count(s.user_id) AS submitted, count(p.user_id) AS paid
FROM v LEFT JOIN s ON s.user_id = v.user_id LEFT JOIN p ON p.user_id = v.user_id GROUP BY 1
