-- The five headers with the lowest order ids.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, SUM(qty * unit_price) AS sub FROM li GROUP BY order_id),
t AS (
  SELECT o.*,
         CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
         CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
  FROM o LEFT JOIN s USING (order_id)),
tt AS (SELECT *, CAST(st + tx AS DECIMAL(12,2)) AS total FROM t), m AS (SELECT DISTINCT member_id, first_name, last_name, email FROM members),
head AS (SELECT tt.order_id, tt.order_date, tt.member_id, m.first_name || ' ' || m.last_name AS member_name,
                m.email AS member_email, tt.st AS subtotal, tt.tx AS tax_amount, tt.total AS total_amount
         FROM tt JOIN m ON m.member_id = tt.member_id)
SELECT * FROM head ORDER BY order_id LIMIT 5
