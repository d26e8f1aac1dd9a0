{{fact_songplays}}
