WITH found AS (SELECT json_extract_string(line, ['$.artist', '$.auth', '$.firstName', '$.gender', '$.itemInSession', '$.lastName', '$.length', '$.level', '$.location', '$.method', '$.page', '$.registration', '$.sessionId', '$.song', '$.status', '$.ts', '$.userAgent', '$.userId']) AS texts
               FROM log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
fitted AS (SELECT [CASE WHEN strlen(v) <= 256 THEN v ELSE left(v, list_max([k FOR k IN range(1, 257) IF strlen(left(v, k)) <= 256])) END
                    FOR v IN texts] AS v FROM found)
SELECT v[1] AS artist,
       v[2] AS auth,
       v[3] AS first_name,
       v[4] AS gender,
       TRY_CAST(TRY_CAST(nullif(trim(v[5]), '') AS DECIMAL(38,10)) AS INTEGER) AS item_in_session,
       v[6] AS last_name,
       TRY_CAST(v[7] AS DECIMAL(18,5)) AS length,
       v[8] AS level,
       v[9] AS location,
       v[10] AS method,
       v[11] AS page,
       TRY_CAST(v[12] AS DECIMAL(18,0)) AS registration,
       TRY_CAST(TRY_CAST(nullif(trim(v[13]), '') AS DECIMAL(38,10)) AS INTEGER) AS session_id,
       v[14] AS song,
       TRY_CAST(TRY_CAST(nullif(trim(v[15]), '') AS DECIMAL(38,10)) AS INTEGER) AS status,
       TRY_CAST(TRY_CAST(nullif(trim(v[16]), '') AS DECIMAL(38,10)) AS BIGINT) AS ts,
       v[17] AS user_agent,
       TRY_CAST(TRY_CAST(nullif(trim(v[18]), '') AS DECIMAL(38,10)) AS INTEGER) AS user_id
FROM fitted
