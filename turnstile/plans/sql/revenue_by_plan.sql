-- Members and revenue with tax per plan; unknown or missing plans form the NULL group.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, SUM(qty * unit_price) AS sub FROM li GROUP BY order_id),
t AS (
  SELECT o.*,
         CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
         CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
  FROM o LEFT JOIN s USING (order_id)),
tt AS (SELECT *, CAST(st + tx AS DECIMAL(12,2)) AS total FROM t),
p AS (SELECT DISTINCT plan_id, plan_name FROM plans),
m AS (SELECT DISTINCT mm.member_id, p.plan_id FROM members mm LEFT JOIN p ON p.plan_id = mm.plan_id),
r AS (SELECT member_id, SUM(total) AS rev FROM tt GROUP BY member_id)
SELECT m.plan_id, p.plan_name, COUNT(*) AS members, CAST(COALESCE(SUM(r.rev), 0) AS DECIMAL(22,2)) AS revenue
FROM m LEFT JOIN r ON r.member_id = m.member_id LEFT JOIN p ON p.plan_id = m.plan_id
GROUP BY m.plan_id, p.plan_name
