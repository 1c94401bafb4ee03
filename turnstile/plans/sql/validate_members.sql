-- Every rule a raw members row breaks, one row per id and rule.
WITH c AS (SELECT member_id, COUNT(*) AS n FROM members GROUP BY member_id),
d AS (SELECT DISTINCT * FROM members)
SELECT DISTINCT * FROM (
SELECT member_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT member_id, 'null:first_name' FROM d WHERE first_name IS NULL
UNION ALL SELECT member_id, 'null:last_name' FROM d WHERE last_name IS NULL
UNION ALL SELECT member_id, 'null:email' FROM d WHERE email IS NULL
UNION ALL SELECT member_id, 'null:status' FROM d WHERE status IS NULL
UNION ALL SELECT member_id, 'null:visit_count' FROM d WHERE visit_count IS NULL
UNION ALL SELECT member_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT member_id, 'length:first_name' FROM d WHERE length(first_name) > 80
UNION ALL SELECT member_id, 'length:last_name' FROM d WHERE length(last_name) > 80
UNION ALL SELECT member_id, 'length:email' FROM d WHERE length(email) > 160
UNION ALL SELECT member_id, 'length:phone' FROM d WHERE length(phone) > 40
UNION ALL SELECT member_id, 'range:visit_count' FROM d WHERE visit_count < 0 OR visit_count > 4294967295
UNION ALL SELECT member_id, 'label:status' FROM d WHERE status IS NOT NULL AND lower(status) NOT IN ('active', 'on_hold', 'cancelled')
UNION ALL SELECT member_id, 'unique:email' FROM (SELECT member_id, lower(strip_accents(email)) AS u0, MIN(member_id) OVER (PARTITION BY u0) AS keeper FROM d) x WHERE u0 IS NOT NULL AND member_id <> keeper
UNION ALL SELECT member_id, 'orphan:plan_id' FROM d WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
) v
ORDER BY 1, 2
