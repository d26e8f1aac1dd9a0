WITH e AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS activity_date, count(*) AS events
           FROM (SELECT DISTINCT * FROM listen_log) GROUP BY 1),
p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS activity_date, count(*) AS plays,
             count(DISTINCT nullif(trim(userId), '')) AS listeners,
             count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(*) FILTER (WHERE level = 'free') AS free_plays
      FROM {{_distinct_plays}} GROUP BY 1)
SELECT e.activity_date, e.events, coalesce(p.plays, 0) AS plays, coalesce(p.listeners, 0) AS listeners,
       coalesce(p.paid_plays, 0) AS paid_plays, coalesce(p.free_plays, 0) AS free_plays
FROM e LEFT JOIN p ON e.activity_date = p.activity_date
