SELECT log_file, line_no, (line->>'$.artist') AS artist, (line->>'$.auth') AS auth, (line->>'$.firstName') AS first_name,
       (line->>'$.gender') AS gender, TRY_CAST(TRY_CAST(trim((line->>'$.itemInSession')) AS DECIMAL(38,10)) AS INTEGER) AS item_in_session,
       (line->>'$.lastName') AS last_name, TRY_CAST((line->>'$.length') AS DECIMAL(18,5)) AS length,
       (line->>'$.level') AS level, (line->>'$.location') AS location, (line->>'$.method') AS method,
       (line->>'$.page') AS page, TRY_CAST((line->>'$.registration') AS DECIMAL(18,0)) AS registration,
       TRY_CAST(TRY_CAST(nullif(trim((line->>'$.sessionId')), '') AS DECIMAL(38,10)) AS INTEGER) AS session_id,
       (line->>'$.song') AS song, TRY_CAST(TRY_CAST(trim((line->>'$.status')) AS DECIMAL(38,10)) AS INTEGER) AS status,
       TRY_CAST(TRY_CAST(trim((line->>'$.ts')) AS DECIMAL(38,10)) AS BIGINT) AS ts,
       (line->>'$.userAgent') AS user_agent,
       TRY_CAST(TRY_CAST(nullif(trim((line->>'$.userId')), '') AS DECIMAL(38,10)) AS INTEGER) AS user_id
FROM log_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
