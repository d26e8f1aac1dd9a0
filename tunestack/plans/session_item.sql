WITH h AS {{session_history}},
k AS (SELECT session_id, item_in_session FROM h ORDER BY session_id, item_in_session LIMIT 1)
SELECT h.artist, h.song_title, h.song_length FROM h JOIN k USING (session_id, item_in_session)
