SELECT song_id, count(*) AS records, count(DISTINCT d) AS durations, min(d) AS min_duration, max(d) AS max_duration
FROM (SELECT song_id, TRY_CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,5)) AS d FROM song_catalog WHERE song_id IS NOT NULL)
GROUP BY song_id HAVING count(DISTINCT d) > 1
