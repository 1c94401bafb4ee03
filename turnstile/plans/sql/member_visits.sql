-- Names and visit counts of members 1 and 2.
WITH m AS (SELECT DISTINCT member_id, first_name, last_name, visit_count FROM members WHERE member_id IN (1, 2)),
c AS (SELECT member_id, COUNT(*) AS n FROM (SELECT DISTINCT check_in_id, member_id FROM check_ins) GROUP BY member_id)
SELECT m.member_id, m.first_name || ' ' || m.last_name AS name, CAST(m.visit_count + COALESCE(c.n, 0) AS BIGINT) AS visit_count
FROM m LEFT JOIN c USING (member_id) ORDER BY member_id
