-- Stored visit count plus distinct check-ins per member.
WITH m AS (SELECT DISTINCT member_id, visit_count FROM members),
c AS (SELECT member_id, COUNT(*) AS n FROM (SELECT DISTINCT check_in_id, member_id FROM check_ins) GROUP BY member_id)
SELECT m.member_id, CAST(m.visit_count + COALESCE(c.n, 0) AS BIGINT) AS visit_count FROM m LEFT JOIN c USING (member_id)
