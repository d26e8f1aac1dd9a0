WITH n AS {{dim_users}}
SELECT r.user_id, r.first_name, r.last_name, r.gender, r.level FROM user_roster r
WHERE r.user_id NOT IN (SELECT user_id FROM n)
UNION ALL SELECT CAST(user_id AS BIGINT), first_name, last_name, gender, level FROM n
