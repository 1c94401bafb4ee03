-- Every rule a raw order_items row breaks, one row per id and rule.
WITH c AS (SELECT order_item_id, COUNT(*) AS n FROM order_items GROUP BY order_item_id),
d AS (SELECT DISTINCT * FROM order_items)
SELECT DISTINCT * FROM (
SELECT order_item_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT order_item_id, 'null:order_id' FROM d WHERE order_id IS NULL
UNION ALL SELECT order_item_id, 'null:product_id' FROM d WHERE product_id IS NULL
UNION ALL SELECT order_item_id, 'null:qty' FROM d WHERE qty IS NULL
UNION ALL SELECT order_item_id, 'null:unit_price' FROM d WHERE unit_price IS NULL
UNION ALL SELECT order_item_id, 'length:description' FROM d WHERE length(description) > 200
UNION ALL SELECT order_item_id, 'range:qty' FROM d WHERE qty < 0 OR qty > 4294967295
UNION ALL SELECT order_item_id, 'range:line_total' FROM d WHERE qty * unit_price > 9999999999.99
UNION ALL SELECT order_item_id, 'check:unit_price' FROM d WHERE unit_price < 0
UNION ALL SELECT order_item_id, 'orphan:order_id' FROM d WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT order_item_id, 'orphan:product_id' FROM d WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
) v
ORDER BY 1, 2
