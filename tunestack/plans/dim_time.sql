SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayname(start_time) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM listen_log WHERE page = 'NextSong')
