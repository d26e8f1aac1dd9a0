SELECT 'listen_log' AS table_name, count(*) AS row_count FROM listen_log
UNION ALL SELECT 'song_catalog', count(*) FROM song_catalog
UNION ALL SELECT 'event_csv', count(*) FROM event_csv
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'user_roster', count(*) FROM user_roster
