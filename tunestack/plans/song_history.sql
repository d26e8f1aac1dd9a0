SELECT song_title, user_id, first_name, last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song_title, user_id ORDER BY csv_file DESC, line_no DESC) AS rn
      FROM {{_history_lines}}) WHERE rn = 1
