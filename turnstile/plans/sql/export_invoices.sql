WITH head AS (
-- One header per order of a known member, with recomputed amounts.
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
SELECT * FROM head
),
line AS (
-- Lines of existing products numbered within their order.
WITH il AS (SELECT l.order_id,
                CAST(row_number() OVER (PARTITION BY l.order_id ORDER BY l.order_item_id) AS INTEGER) AS line_no,
                p.sku, p.product_name, p.category, l.qty, l.unit_price,
                CAST(l.qty * l.unit_price AS DECIMAL(12,2)) AS line_total
         FROM (SELECT DISTINCT order_item_id, order_id, product_id, qty, unit_price FROM order_items) l
         JOIN (SELECT DISTINCT product_id, sku, product_name, category FROM products) p ON p.product_id = l.product_id)
SELECT * FROM il
)
SELECT order_id, order_date, member_id, member_name, member_email, subtotal, tax_amount, total_amount,
       coalesce((SELECT list(row(line_no, sku, product_name, category, qty, unit_price, line_total) ORDER BY line_no)
                 FROM line WHERE line.order_id = head.order_id), []) AS lines
FROM head
