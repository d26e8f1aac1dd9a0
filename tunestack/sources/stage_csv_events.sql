SELECT csv_file, line_no, nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(gender, '') AS gender,
       CASE WHEN regexp_full_match(trim(itemInSession), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(itemInSession), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS item_in_session, nullif(lastName, '') AS last_name,
       CASE WHEN regexp_full_match(trim(length), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(length) AS DOUBLE) END AS length,
       nullif(level, '') AS level, nullif(location, '') AS location,
       CASE WHEN regexp_full_match(trim(sessionId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(sessionId), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS session_id, nullif(song, '') AS song,
       CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(userId), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS user_id
FROM event_csv
WHERE (trim(itemInSession) = '' OR (regexp_full_match(trim(itemInSession), '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract(trim(itemInSession), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL)) AND (trim(sessionId) = '' OR (regexp_full_match(trim(sessionId), '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract(trim(sessionId), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL))
  AND (trim(userId) = '' OR (regexp_full_match(trim(userId), '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_extract(trim(userId), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL))
  AND (trim(length) = '' OR regexp_full_match(trim(length), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
