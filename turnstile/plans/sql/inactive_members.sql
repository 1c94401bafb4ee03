-- Active members without a check-in on or after 2025-10-03.
WITH m AS (SELECT DISTINCT member_id, email FROM members WHERE lower(status) = 'active'),
l AS (SELECT member_id, MAX(check_in_time) AS last_check_in FROM check_ins
      WHERE check_in_time IS NOT NULL GROUP BY member_id)
SELECT m.member_id, m.email, l.last_check_in FROM m LEFT JOIN l USING (member_id)
WHERE l.last_check_in IS NULL OR l.last_check_in < TIMESTAMP '2025-10-03 00:00:00'
