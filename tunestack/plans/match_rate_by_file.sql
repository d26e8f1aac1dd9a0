WITH p AS (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY log_file, userId, sessionId, itemInSession, ts
                                   ORDER BY song NULLS LAST, artist NULLS LAST, length NULLS LAST) AS rn
      FROM listen_log WHERE page = 'NextSong') WHERE rn = 1),
k AS (SELECT DISTINCT title, artist_name, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS dur FROM song_catalog),
m AS (SELECT p.log_file, EXISTS (SELECT 1 FROM k WHERE k.title = p.song AND k.artist_name = p.artist
                                  AND k.dur = TRY_CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,5))) AS hit FROM p)
SELECT log_file, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM m GROUP BY log_file
