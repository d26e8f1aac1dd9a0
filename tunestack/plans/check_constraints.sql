WITH f AS {{fact_songplays}}, u AS {{dim_users}}, s AS {{dim_songs}}, a AS {{dim_artists}}, t AS {{dim_time}}
SELECT 'songplays_pk' AS constraint_name, (SELECT count(*) - count(DISTINCT songplay_id) FROM f) AS breaches
UNION ALL SELECT 'songplays_user_not_null', (SELECT count(*) FROM f WHERE user_id IS NULL)
UNION ALL SELECT 'songplays_song_fk', (SELECT count(*) FROM f WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s))
UNION ALL SELECT 'songplays_artist_fk', (SELECT count(*) FROM f WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a))
UNION ALL SELECT 'songplays_user_fk', (SELECT count(*) FROM f WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u))
UNION ALL SELECT 'songplays_time_fk', (SELECT count(*) FROM f WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t))
UNION ALL SELECT 'songs_artist_fk', (SELECT count(*) FROM s WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a))
