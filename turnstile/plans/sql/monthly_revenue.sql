-- Revenue including tax per month of order date.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
li AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, SUM(qty * unit_price) AS sub FROM li GROUP BY order_id),
t AS (
  SELECT o.*,
         CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
         CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
  FROM o LEFT JOIN s USING (order_id)),
tt AS (SELECT *, CAST(st + tx AS DECIMAL(12,2)) AS total FROM t)
SELECT strftime(order_date, '%Y-%m') AS ym, CAST(SUM(total) AS DECIMAL(22,2)) AS revenue
FROM tt GROUP BY 1 ORDER BY 1
