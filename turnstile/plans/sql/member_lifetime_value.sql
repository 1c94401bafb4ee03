-- Orders, revenue with tax and first and last order date of every member.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, SUM(qty * unit_price) AS sub FROM li GROUP BY order_id),
t AS (
  SELECT o.*,
         CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
         CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
  FROM o LEFT JOIN s USING (order_id)),
tt AS (SELECT *, CAST(st + tx AS DECIMAL(12,2)) AS total FROM t),
m AS (SELECT DISTINCT member_id FROM members),
g AS (SELECT member_id, COUNT(*) AS n, SUM(total) AS rev, MIN(order_date) AS f, MAX(order_date) AS l
      FROM tt GROUP BY member_id)
SELECT m.member_id, CAST(COALESCE(g.n, 0) AS BIGINT) AS orders,
       CAST(COALESCE(g.rev, 0) AS DECIMAL(22,2)) AS revenue, g.f AS first_order, g.l AS last_order
FROM m LEFT JOIN g ON g.member_id = m.member_id
