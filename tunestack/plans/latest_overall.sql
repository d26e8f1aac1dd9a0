SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts, firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_log WHERE page = 'NextSong'
) WHERE user_id IS NOT NULL
ORDER BY ts DESC, user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, level NULLS LAST
LIMIT 1
