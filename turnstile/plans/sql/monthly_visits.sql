-- Distinct timed check-ins and distinct members per month.
WITH c AS (SELECT DISTINCT check_in_id, member_id, check_in_time FROM check_ins WHERE check_in_time IS NOT NULL)
SELECT strftime(check_in_time, '%Y-%m') AS ym, COUNT(*) AS check_ins, COUNT(DISTINCT member_id) AS members
FROM c GROUP BY 1 ORDER BY 1
