WITH listen_log AS (
  SELECT * FROM main.listen_log
  WHERE CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) BETWEEN DATE '2025-12-30' AND DATE '2026-01-02'),
n AS (
  SELECT 'songplays' AS table_name, count(*) AS n, count(*) - count(songplay_id) AS nulls FROM {{date_range_load_job}}
  UNION ALL SELECT 'users', count(*), count(*) - count(user_id) FROM {{dim_users}}
  UNION ALL SELECT 'songs', count(*), count(*) - count(song_id) FROM {{dim_songs}}
  UNION ALL SELECT 'artists', count(*), count(*) - count(artist_id) FROM {{dim_artists}}
  UNION ALL SELECT 'time', count(*), count(*) - count(start_time) FROM {{dim_time}})
SELECT table_name, 'rows' AS check_name, n AS observed, n > 22 AS passed FROM n
UNION ALL SELECT table_name, 'null_keys', nulls, nulls = 0 FROM n
