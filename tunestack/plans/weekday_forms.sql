SELECT play_date, dayname(play_date) AS day_name, rpad(lower(dayname(play_date)), 9, ' ') AS day_name_padded,
       CAST(dayofweek(play_date) + 1 AS INTEGER) AS day_from_one, CAST(dayofweek(play_date) AS INTEGER) AS day_from_zero
FROM (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date FROM listen_log WHERE page = 'NextSong')
