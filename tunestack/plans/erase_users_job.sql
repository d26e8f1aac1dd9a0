WITH gone AS (SELECT user_id FROM {{cancellations}}),
owner AS (SELECT user_id FROM (
  SELECT user_id, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY csv_file DESC, line_no DESC) AS rn
  FROM {{_history_lines}}) WHERE rn = 1),
t AS (
  SELECT 'songplays' AS table_name, user_id FROM {{fact_songplays}}
  UNION ALL SELECT 'users', user_id FROM {{dim_users}}
  UNION ALL SELECT 'session_history', user_id FROM owner
  UNION ALL SELECT 'user_history', user_id FROM {{user_history}}
  UNION ALL SELECT 'song_history', user_id FROM {{song_history}})
SELECT table_name, count(*) AS rows_before, count(gone.user_id) AS rows_erased, count(*) - count(gone.user_id) AS rows_after
FROM t LEFT JOIN gone ON gone.user_id = t.user_id GROUP BY 1
