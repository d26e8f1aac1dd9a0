WITH p AS (SELECT ts * 100 AS a, ts * 100 + CAST(max(TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5))) * 100000 AS BIGINT) AS b
           FROM listen_log WHERE page = 'NextSong' GROUP BY userId, sessionId, itemInSession, ts),
r AS (SELECT a, b FROM p WHERE b > a),
steps AS (SELECT a AS t, 1 AS d FROM r UNION ALL SELECT b, -1 FROM r
          UNION ALL SELECT unnest(range(a // 8640000000 + 1, (b - 1) // 8640000000 + 1)) * 8640000000, 0 FROM r),
playing AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n FROM steps GROUP BY t)
SELECT CAST(make_timestamp(t * 10) AS DATE) AS play_date, CAST(n AS BIGINT) AS peak_plays, make_timestamp(t * 10) AS peak_at
FROM playing WHERE n > 0 QUALIFY row_number() OVER (PARTITION BY t // 8640000000 ORDER BY n DESC, t) = 1
