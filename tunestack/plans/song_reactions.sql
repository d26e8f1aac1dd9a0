WITH f AS {{fact_songplays}},
r AS (SELECT DISTINCT * FROM listen_log WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
e AS (SELECT row_number() OVER () AS n, sessionId, ts, page,
             CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id FROM r),
b AS (SELECT e.page, f.song_id
      FROM e JOIN f ON f.user_id = e.user_id AND f.session_id = e.sessionId AND f.start_time < make_timestamp(e.ts * 1000)
      QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY f.start_time DESC, f.songplay_id) = 1)
SELECT song_id, count(*) FILTER (page IS NULL) AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM (SELECT song_id, NULL AS page FROM f UNION ALL SELECT song_id, page FROM b)
WHERE song_id IS NOT NULL GROUP BY song_id
