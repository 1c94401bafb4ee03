-- Stored visit count plus accepted check-ins (timed, location of at most 100 characters, known member).
WITH m AS (SELECT DISTINCT member_id, visit_count FROM members),
ok AS (SELECT DISTINCT check_in_id, member_id FROM check_ins
       WHERE check_in_time IS NOT NULL AND (location IS NULL OR length(location) <= 100)
         AND member_id IN (SELECT member_id FROM members)),
c AS (SELECT member_id, COUNT(*) AS n FROM ok GROUP BY member_id)
SELECT m.member_id, CAST(m.visit_count + COALESCE(c.n, 0) AS BIGINT) AS visit_count
FROM m LEFT JOIN c USING (member_id) ORDER BY member_id
