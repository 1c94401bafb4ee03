-- Accepted orders (copies merged) with their accepted lines, line count and amounts.
WITH c_shop_orders AS (SELECT order_id, COUNT(*) AS n FROM shop_orders GROUP BY order_id),
d_shop_orders AS (SELECT DISTINCT * FROM shop_orders),
v_shop_orders AS (SELECT DISTINCT * FROM (
SELECT order_id, 'repeat' AS rule FROM c_shop_orders WHERE n > 1
UNION ALL SELECT order_id, 'null:member_id' FROM d_shop_orders WHERE member_id IS NULL
UNION ALL SELECT order_id, 'null:order_date' FROM d_shop_orders WHERE order_date IS NULL
UNION ALL SELECT order_id, 'null:status' FROM d_shop_orders WHERE status IS NULL
UNION ALL SELECT order_id, 'null:subtotal' FROM d_shop_orders WHERE subtotal IS NULL
UNION ALL SELECT order_id, 'null:tax_amount' FROM d_shop_orders WHERE tax_amount IS NULL
UNION ALL SELECT order_id, 'null:created_at' FROM d_shop_orders WHERE created_at IS NULL
UNION ALL SELECT order_id, 'label:status' FROM d_shop_orders WHERE status IS NOT NULL AND lower(status) NOT IN ('new', 'paid', 'cancelled')
UNION ALL SELECT order_id, 'label:payment_method' FROM d_shop_orders WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('cash', 'card', 'online')
UNION ALL SELECT order_id, 'orphan:member_id' FROM d_shop_orders WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v),
c_order_items AS (SELECT order_item_id, COUNT(*) AS n FROM order_items GROUP BY order_item_id),
d_order_items AS (SELECT DISTINCT * FROM order_items),
v_order_items AS (SELECT DISTINCT * FROM (
SELECT order_item_id, 'repeat' AS rule FROM c_order_items WHERE n > 1
UNION ALL SELECT order_item_id, 'null:order_id' FROM d_order_items WHERE order_id IS NULL
UNION ALL SELECT order_item_id, 'null:product_id' FROM d_order_items WHERE product_id IS NULL
UNION ALL SELECT order_item_id, 'null:qty' FROM d_order_items WHERE qty IS NULL
UNION ALL SELECT order_item_id, 'null:unit_price' FROM d_order_items WHERE unit_price IS NULL
UNION ALL SELECT order_item_id, 'length:description' FROM d_order_items WHERE length(description) > 200
UNION ALL SELECT order_item_id, 'range:qty' FROM d_order_items WHERE qty < 0 OR qty > 4294967295
UNION ALL SELECT order_item_id, 'range:line_total' FROM d_order_items WHERE qty * unit_price > 9999999999.99
UNION ALL SELECT order_item_id, 'check:unit_price' FROM d_order_items WHERE unit_price < 0
UNION ALL SELECT order_item_id, 'orphan:order_id' FROM d_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT order_item_id, 'orphan:product_id' FROM d_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
) v),
ok_o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM v_shop_orders WHERE rule <> 'repeat')),
ok_l AS (SELECT DISTINCT * FROM order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM v_order_items WHERE rule <> 'repeat')
         AND order_id IN (SELECT order_id FROM ok_o)),
s AS (SELECT order_id, COUNT(*) AS n, SUM(qty * unit_price) AS sub FROM ok_l GROUP BY order_id),
t AS (SELECT o.order_id, o.member_id, COALESCE(s.n, 0) AS n_lines,
             CASE WHEN s.sub IS NOT NULL THEN CAST(s.sub AS DECIMAL(12,2)) ELSE o.subtotal END AS st,
             CASE WHEN s.sub IS NOT NULL THEN CAST(ROUND(s.sub * 0.23, 2) AS DECIMAL(12,2)) ELSE o.tax_amount END AS tx
      FROM ok_o o LEFT JOIN s USING (order_id))
SELECT order_id, member_id, CAST(n_lines AS BIGINT) AS n_lines, st AS subtotal, tx AS tax_amount,
       CAST(st + tx AS DECIMAL(12,2)) AS total_amount FROM t ORDER BY order_id
