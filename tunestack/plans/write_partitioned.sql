SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS row_count
FROM {{fact_songplays}} GROUP BY 1, 2
