WITH f AS {{fact_songplays}}, u AS {{dim_users}}, s AS {{dim_songs}}, a AS {{dim_artists}}, t AS {{dim_time}},
n AS (
  SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_count FROM f
  UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM f
  UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f
  UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM s
  UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
)
SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM n
