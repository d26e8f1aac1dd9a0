WITH f AS {{fact_songplays}}, u AS {{dim_users}}, s AS {{dim_songs}}, a AS {{dim_artists}}, t AS {{dim_time}},
k AS (
  SELECT 'songplays' AS table_name, songplay_id AS key_value, row_number() OVER (ORDER BY songplay_id) AS position FROM f
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), row_number() OVER (ORDER BY user_id) FROM u
  UNION ALL SELECT 'songs', song_id, row_number() OVER (ORDER BY song_id) FROM s
  UNION ALL SELECT 'artists', artist_id, row_number() OVER (ORDER BY artist_id) FROM a
  UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), row_number() OVER (ORDER BY start_time) FROM t
)
SELECT table_name, key_value, CAST(position AS INTEGER) AS position FROM k WHERE position <= 5
