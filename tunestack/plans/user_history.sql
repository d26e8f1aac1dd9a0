SELECT user_id, session_id, item_in_session, artist, song_title, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session ORDER BY csv_file DESC, line_no DESC) AS rn
      FROM {{_history_lines}}) WHERE rn = 1
