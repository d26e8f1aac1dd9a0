SELECT CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'artist')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'artist')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'artist')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'artist')[1] || '"'), k)) <= 256])) END AS artist,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'auth')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'auth')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'auth')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'auth')[1] || '"'), k)) <= 256])) END AS auth,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'firstname')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'firstname')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'firstname')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'firstname')[1] || '"'), k)) <= 256])) END AS firstname,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'gender')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'gender')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'gender')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'gender')[1] || '"'), k)) <= 256])) END AS gender,
       TRY_CAST(TRY_CAST(nullif(trim(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'iteminsession')[1] || '"')), '') AS DECIMAL(38,10)) AS INTEGER) AS iteminsession,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'lastname')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'lastname')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'lastname')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'lastname')[1] || '"'), k)) <= 256])) END AS lastname,
       TRY_CAST(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'length')[1] || '"') AS DECIMAL(18,5)) AS length,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'level')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'level')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'level')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'level')[1] || '"'), k)) <= 256])) END AS level,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'location')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'location')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'location')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'location')[1] || '"'), k)) <= 256])) END AS location,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'method')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'method')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'method')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'method')[1] || '"'), k)) <= 256])) END AS method,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'page')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'page')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'page')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'page')[1] || '"'), k)) <= 256])) END AS page,
       TRY_CAST(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'registration')[1] || '"') AS DECIMAL(18,0)) AS registration,
       TRY_CAST(TRY_CAST(nullif(trim(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'sessionid')[1] || '"')), '') AS DECIMAL(38,10)) AS INTEGER) AS sessionid,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'song')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'song')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'song')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'song')[1] || '"'), k)) <= 256])) END AS song,
       TRY_CAST(TRY_CAST(nullif(trim(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'status')[1] || '"')), '') AS DECIMAL(38,10)) AS INTEGER) AS status,
       TRY_CAST(TRY_CAST(trim(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'ts')[1] || '"')) AS DECIMAL(38,10)) AS BIGINT) AS ts,
       CASE WHEN strlen(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'useragent')[1] || '"')) <= 256 THEN json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'useragent')[1] || '"') ELSE left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'useragent')[1] || '"'), list_max([k FOR k IN range(1, 257) IF strlen(left(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'useragent')[1] || '"'), k)) <= 256])) END AS useragent,
       TRY_CAST(TRY_CAST(nullif(trim(json_extract_string(line, '$."' || list_filter(json_keys(line), lambda k: lower(k) = 'userid')[1] || '"')), '') AS DECIMAL(38,10)) AS INTEGER) AS userid
FROM log_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
