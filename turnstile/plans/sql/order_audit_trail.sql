-- Audit records of the order of the lowest merchandise line.
WITH au AS (SELECT l.order_item_id, 'STOCK_DECREMENT' AS action, 'products' AS table_name,
                CAST(l.product_id AS VARCHAR) AS record_id,
                CAST(json_object('order_id', l.order_id, 'qty', l.qty, 'order_item_id', l.order_item_id) AS VARCHAR) AS details
         FROM (SELECT DISTINCT order_item_id, order_id, product_id, qty FROM order_items) l
         WHERE l.product_id IN (SELECT product_id FROM products WHERE lower(category) = 'merch'))
SELECT action, table_name, record_id, details FROM au
WHERE CAST(json_extract(details, '$.order_id') AS BIGINT) =
      (SELECT order_id FROM order_items WHERE order_item_id = (SELECT MIN(order_item_id) FROM au) LIMIT 1)
