-- Every rule a raw check_ins row breaks, one row per id and rule.
WITH c AS (SELECT check_in_id, COUNT(*) AS n FROM check_ins GROUP BY check_in_id),
d AS (SELECT DISTINCT * FROM check_ins)
SELECT DISTINCT * FROM (
SELECT check_in_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT check_in_id, 'null:member_id' FROM d WHERE member_id IS NULL
UNION ALL SELECT check_in_id, 'null:check_in_time' FROM d WHERE check_in_time IS NULL
UNION ALL SELECT check_in_id, 'length:location' FROM d WHERE length(location) > 100
UNION ALL SELECT check_in_id, 'orphan:member_id' FROM d WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v
ORDER BY 1, 2
