SELECT md5(concat_ws('|', coalesce(CAST(d.user_id AS VARCHAR), ''), coalesce(CAST(d.session_id AS VARCHAR), ''),
                     coalesce(CAST(d.item_in_session AS VARCHAR), ''), coalesce(CAST(d.ts AS VARCHAR), ''))) AS songplay_id,
       make_timestamp(d.ts * 1000) AS start_time, d.user_id, d.level, b.song_id, b.artist_id,
       d.session_id, d.location, d.user_agent
FROM {{_plays_dedup}} d
LEFT JOIN {{_best_match}} b
  ON d.song = b.title AND d.artist = b.artist_name
 AND TRY_CAST(CAST(d.length AS VARCHAR) AS DECIMAL(18,5)) = b.dur
