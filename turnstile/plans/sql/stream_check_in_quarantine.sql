-- Check-ins breaking a rule on arrival: repeated, untimed, long location or unknown member.
WITH n AS (SELECT check_in_id, COUNT(*) AS copies FROM check_ins GROUP BY check_in_id),
d AS (SELECT DISTINCT * FROM check_ins)
SELECT * FROM (
  SELECT check_in_id, 'repeat' AS rule FROM n WHERE copies > 1
  UNION ALL SELECT check_in_id, 'null:check_in_time' FROM d WHERE check_in_time IS NULL
  UNION ALL SELECT check_in_id, 'length:location' FROM d WHERE length(location) > 100
  UNION ALL SELECT check_in_id, 'orphan:member_id' FROM d WHERE member_id NOT IN (SELECT member_id FROM members)
) q ORDER BY 1, 2
