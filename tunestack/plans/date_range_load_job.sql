WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id,
         CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS load_date
  FROM listen_log WHERE page = 'NextSong'
),
r AS (SELECT * FROM p WHERE load_date BETWEEN DATE '2025-12-30' AND DATE '2026-01-02'),
d AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY load_date, user_id, sessionId, itemInSession, ts
      ORDER BY level NULLS LAST, location NULLS LAST, userAgent NULLS LAST, song NULLS LAST, artist NULLS LAST,
               length NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT md5(concat_ws('|', coalesce(CAST(d.user_id AS VARCHAR), ''), coalesce(CAST(d.sessionId AS VARCHAR), ''),
                     coalesce(CAST(d.itemInSession AS VARCHAR), ''), coalesce(CAST(d.ts AS VARCHAR), ''))) AS songplay_id,
       make_timestamp(d.ts * 1000) AS start_time, d.user_id, d.level, b.song_id, b.artist_id, d.sessionId AS session_id,
       d.location, d.userAgent AS user_agent, d.load_date
FROM d LEFT JOIN {{_best_match}} b
  ON d.song = b.title AND d.artist = b.artist_name AND TRY_CAST(CAST(d.length AS VARCHAR) AS DECIMAL(18,5)) = b.dur
