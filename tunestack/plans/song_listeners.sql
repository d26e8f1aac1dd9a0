WITH h AS {{song_history}},
t AS (SELECT song_title FROM h GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT h.user_id, h.first_name, h.last_name FROM h JOIN t USING (song_title) ORDER BY h.user_id
