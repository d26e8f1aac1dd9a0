WITH plays AS (
  SELECT strftime(start_time, '%Y-%m') AS month, user_id, artist_id, count(*) AS n
  FROM {{fact_songplays}} WHERE user_id IS NOT NULL AND level = 'paid' GROUP BY ALL),
shares AS (SELECT *, 999 * n AS due, sum(n) OVER (PARTITION BY month, user_id) AS total FROM plays),
whole AS (SELECT *, due // total AS cents, row_number() OVER (PARTITION BY month, user_id ORDER BY due % total DESC, artist_id NULLS LAST) AS place FROM shares),
paid AS (SELECT *, cents + CASE WHEN place <= 999 - sum(cents) OVER (PARTITION BY month, user_id) THEN 1 ELSE 0 END AS share FROM whole)
SELECT month, artist_id, count(*) AS payers, CAST(sum(n) AS BIGINT) AS plays, CAST(sum(share) AS BIGINT) AS cents FROM paid GROUP BY month, artist_id
