WITH g AS (SELECT *, count(*) AS n FROM listen_log GROUP BY ALL)
SELECT log_file, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM g GROUP BY log_file
