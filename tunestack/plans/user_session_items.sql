WITH h AS {{user_history}},
k AS (SELECT session_id, user_id FROM h ORDER BY session_id, user_id LIMIT 1)
SELECT h.item_in_session, h.artist, h.song_title, h.first_name, h.last_name
FROM h JOIN k USING (session_id, user_id) ORDER BY h.item_in_session
