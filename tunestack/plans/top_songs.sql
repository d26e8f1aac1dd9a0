WITH f AS {{fact_songplays}}, s AS {{dim_songs}}, a AS {{dim_artists}},
c AS (SELECT song_id, count(*) AS plays FROM f WHERE song_id IS NOT NULL GROUP BY song_id
      ORDER BY plays DESC, song_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.song_id) AS INTEGER) AS rank,
       c.song_id, s.title, a.name AS artist_name, c.plays
FROM c LEFT JOIN s ON c.song_id = s.song_id LEFT JOIN a ON s.artist_id = a.artist_id
ORDER BY rank
