-- Five members with the highest revenue including tax; ties to the lower id.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, SUM(qty * unit_price) AS sub FROM li GROUP BY order_id),
t AS (
  SELECT o.*,
         CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
         CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
  FROM o LEFT JOIN s USING (order_id)),
tt AS (SELECT *, CAST(st + tx AS DECIMAL(12,2)) AS total FROM t),
m AS (SELECT DISTINCT member_id, first_name, last_name FROM members)
SELECT m.member_id, m.first_name || ' ' || m.last_name AS member,
       CAST(SUM(tt.total) AS DECIMAL(22,2)) AS total_revenue
FROM tt JOIN m ON m.member_id = tt.member_id
GROUP BY m.member_id, m.first_name, m.last_name
ORDER BY total_revenue DESC, m.member_id
LIMIT 5
