WITH f AS {{fact_songplays}},
d AS (SELECT artist_id, CAST(start_time AS DATE) AS play_date, count(DISTINCT user_id) AS listeners
      FROM f WHERE artist_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT d.artist_id, d.play_date, d.listeners, d.listeners - coalesce(p.listeners, 0) AS change
FROM d LEFT JOIN d p ON p.artist_id = d.artist_id AND p.play_date = d.play_date - INTERVAL 1 DAY
