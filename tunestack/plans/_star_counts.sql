SELECT 'songplays' AS table_name, count(*) AS row_count FROM {{fact_songplays}}
UNION ALL SELECT 'users', count(*) FROM {{dim_users}}
UNION ALL SELECT 'songs', count(*) FROM {{dim_songs}}
UNION ALL SELECT 'artists', count(*) FROM {{dim_artists}}
UNION ALL SELECT 'time', count(*) FROM {{dim_time}}
