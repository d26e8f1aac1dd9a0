SELECT session_id, item_in_session, artist, song_title,
       CASE WHEN regexp_full_match(trim(length_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(length_text) AS DOUBLE) END AS song_length
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY csv_file DESC, line_no DESC) AS rn
      FROM {{_history_lines}}) WHERE rn = 1
