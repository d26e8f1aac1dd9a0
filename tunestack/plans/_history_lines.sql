SELECT csv_file, line_no, CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(userId), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS user_id, CASE WHEN regexp_full_match(trim(sessionId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(sessionId), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS session_id, CASE WHEN regexp_full_match(trim(itemInSession), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(itemInSession), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS item_in_session,
       artist, song AS song_title, firstName AS first_name, lastName AS last_name, length AS length_text
FROM event_csv
WHERE artist != ''
  AND CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(userId), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(sessionId), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(sessionId), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(itemInSession), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(itemInSession), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NOT NULL
