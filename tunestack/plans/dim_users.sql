SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY ts DESC, first_name DESC NULLS FIRST, last_name DESC NULLS FIRST,
               gender DESC NULLS FIRST, level DESC NULLS FIRST) AS rn
  FROM (
    SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
           ts, firstName AS first_name, lastName AS last_name, gender, level
    FROM listen_log
  ) WHERE user_id IS NOT NULL
) WHERE rn = 1
