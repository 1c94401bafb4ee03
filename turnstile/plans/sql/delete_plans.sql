-- Inactive plans with the members whose plan is cleared.
WITH r AS (SELECT DISTINCT plan_id FROM plans WHERE NOT is_active),
m AS (SELECT plan_id, COUNT(DISTINCT member_id) AS n FROM members GROUP BY 1)
SELECT r.plan_id, COALESCE(m.n, 0) AS members_detached FROM r LEFT JOIN m USING (plan_id) ORDER BY r.plan_id
