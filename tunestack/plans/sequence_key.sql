SELECT songplay_id, row_number() OVER (ORDER BY start_time, songplay_id) AS play_seq FROM {{fact_songplays}}
