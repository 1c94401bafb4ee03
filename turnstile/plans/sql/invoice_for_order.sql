-- Lines of the lowest order id that has a line.
WITH il AS (SELECT l.order_id,
                CAST(row_number() OVER (PARTITION BY l.order_id ORDER BY l.order_item_id) AS INTEGER) AS line_no,
                p.sku, p.product_name, p.category, l.qty, l.unit_price,
                CAST(l.qty * l.unit_price AS DECIMAL(12,2)) AS line_total
         FROM (SELECT DISTINCT order_item_id, order_id, product_id, qty, unit_price FROM order_items) l
         JOIN (SELECT DISTINCT product_id, sku, product_name, category FROM products) p ON p.product_id = l.product_id)
SELECT * FROM il WHERE order_id = (SELECT MIN(order_id) FROM order_items) ORDER BY line_no
