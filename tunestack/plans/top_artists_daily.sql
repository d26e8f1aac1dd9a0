WITH p AS (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts ORDER BY artist NULLS LAST) AS rn
      FROM listen_log WHERE page = 'NextSong') WHERE rn = 1),
c AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, artist, count(*) AS plays
      FROM p WHERE artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, artist) AS rank FROM c)
SELECT play_date, CAST(rank AS INTEGER) AS rank, artist, plays FROM r WHERE rank <= 3
