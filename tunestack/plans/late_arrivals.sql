WITH d AS (SELECT log_file, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM listen_log)
SELECT log_file, file_date, count(*) AS rows, count(*) FILTER (WHERE d < file_date) AS late_rows,
       CAST(greatest(coalesce(max(date_diff('day', d, file_date)), 0), 0) AS INTEGER) AS max_days_late
FROM d GROUP BY log_file, file_date
