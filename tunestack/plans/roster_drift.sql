WITH n AS {{dim_users}}
SELECT coalesce(r.user_id, CAST(n.user_id AS BIGINT)) AS user_id,
       CASE WHEN r.user_id IS NULL THEN 'new' WHEN n.user_id IS NULL THEN 'absent'
            WHEN r.first_name IS NOT DISTINCT FROM n.first_name AND r.last_name IS NOT DISTINCT FROM n.last_name
             AND r.gender IS NOT DISTINCT FROM n.gender AND r.level IS NOT DISTINCT FROM n.level THEN 'same'
            ELSE 'changed' END AS status,
       r.level AS level_before, n.level AS level_after
FROM user_roster r FULL OUTER JOIN n ON r.user_id = n.user_id
