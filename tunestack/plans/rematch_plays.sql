WITH missed AS (
  SELECT md5(concat_ws('|', coalesce(CAST(d.user_id AS VARCHAR), ''), coalesce(CAST(d.session_id AS VARCHAR), ''),
                       coalesce(CAST(d.item_in_session AS VARCHAR), ''), coalesce(CAST(d.ts AS VARCHAR), ''))) AS songplay_id,
         trim(regexp_replace(lower(d.song), ' +', ' ', 'g')) AS title,
         regexp_replace(trim(regexp_replace(lower(d.artist), ' +', ' ', 'g')), ' (feat\.|featuring) .*', '', 's') AS name,
         TRY_CAST(CAST(d.length AS VARCHAR) AS DECIMAL(18,5)) AS length
  FROM {{_plays_dedup}} d
  LEFT JOIN {{_best_match}} b
    ON d.song = b.title AND d.artist = b.artist_name AND TRY_CAST(CAST(d.length AS VARCHAR) AS DECIMAL(18,5)) = b.dur
  WHERE b.artist_id IS NULL),
c AS (
  SELECT song_id, artist_id, trim(regexp_replace(lower(title), ' +', ' ', 'g')) AS title,
         regexp_replace(trim(regexp_replace(lower(artist_name), ' +', ' ', 'g')), ' (feat\.|featuring) .*', '', 's') AS name,
         TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS duration
  FROM song_catalog WHERE song_id IS NOT NULL)
SELECT songplay_id, song_id, artist_id, length_gap FROM (
  SELECT m.songplay_id, c.song_id, c.artist_id, CAST(abs(m.length - c.duration) AS DECIMAL(18,5)) AS length_gap,
         row_number() OVER (PARTITION BY m.songplay_id ORDER BY abs(m.length - c.duration), c.song_id, c.artist_id NULLS LAST) AS rn
  FROM missed m JOIN c ON c.title = m.title AND c.name = m.name AND abs(m.length - c.duration) <= 1)
WHERE rn = 1
