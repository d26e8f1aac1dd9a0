WITH f AS {{fact_songplays}}, u AS {{dim_users}}, s AS {{dim_songs}}, a AS {{dim_artists}}, t AS {{dim_time}},
c AS (
  SELECT 'songplays' AS table_name, count(*) AS n, count(*) FILTER (WHERE songplay_id IS NULL) AS nulls, count(DISTINCT songplay_id) AS d FROM f
  UNION ALL SELECT 'users', count(*), count(*) FILTER (WHERE user_id IS NULL), count(DISTINCT user_id) FROM u
  UNION ALL SELECT 'songs', count(*), count(*) FILTER (WHERE song_id IS NULL), count(DISTINCT song_id) FROM s
  UNION ALL SELECT 'artists', count(*), count(*) FILTER (WHERE artist_id IS NULL), count(DISTINCT artist_id) FROM a
  UNION ALL SELECT 'time', count(*), count(*) FILTER (WHERE start_time IS NULL), count(DISTINCT start_time) FROM t
)
SELECT table_name, 'not_empty' AS check_name, n AS observed, n > 0 AS passed FROM c
UNION ALL SELECT table_name, 'above_threshold', n, n > 22 FROM c
UNION ALL SELECT table_name, 'key_nulls', nulls, nulls = 0 FROM c
UNION ALL SELECT table_name, 'key_repeats', n - nulls - d, n - nulls - d = 0 FROM c
