-- Visit counts before and after the check-in batch, for members it names.
WITH m AS (SELECT DISTINCT member_id, first_name, last_name, visit_count FROM members),
c AS (SELECT member_id, COUNT(*) AS n FROM (SELECT DISTINCT check_in_id, member_id FROM check_ins) GROUP BY member_id)
SELECT m.member_id, m.first_name || ' ' || m.last_name AS name, m.visit_count AS visits_before,
       CAST(m.visit_count + c.n AS BIGINT) AS visits_after
FROM m JOIN c USING (member_id) ORDER BY m.member_id
