WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, moment ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
    FROM (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
                 ts * 1000 AS moment, sessionId, itemInSession, firstName AS first_name, lastName AS last_name, gender, level FROM listen_log)
    WHERE user_id IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT user_id, epoch_us(updated_at) AS moment, first_name, last_name, gender, level FROM user_roster
  UNION ALL
  SELECT l.user_id, l.moment, l.first_name, l.last_name, l.gender, l.level FROM l LEFT JOIN user_roster r ON r.user_id = l.user_id
  WHERE r.user_id IS NULL OR l.moment > epoch_us(r.updated_at)),
c AS (
  SELECT *, row(first_name, last_name, gender, level) AS v, lag(row(first_name, last_name, gender, level)) OVER w AS p, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY moment))
SELECT CAST(user_id AS BIGINT) AS user_id, first_name, last_name, gender, level, make_timestamp(moment) AS valid_from,
       make_timestamp(lead(moment) OVER (PARTITION BY user_id ORDER BY moment)) AS valid_to
FROM c WHERE n = 1 OR v IS DISTINCT FROM p
