WITH p AS (SELECT strftime(make_timestamp(d.ts * 1000), '%Y-%m') AS month, dayname(make_timestamp(d.ts * 1000)) AS weekday,
                  d.level, u.gender, nullif(trim(d.userId), '') AS listener
           FROM {{_distinct_plays}} d LEFT JOIN {{dim_users}} u ON TRY_CAST(nullif(trim(d.userId), '') AS INTEGER) = u.user_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN grouping(level) = 0 THEN 'level' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS dims,
       month, weekday, level, gender, count(*) AS plays, count(DISTINCT listener) AS listeners
FROM p GROUP BY CUBE (month, weekday, level, gender)
