-- Stock after merchandise lines.
WITH p AS (SELECT DISTINCT * FROM products),
sold AS (SELECT product_id, SUM(qty) AS sold FROM (SELECT DISTINCT order_item_id, product_id, qty FROM order_items)
         WHERE product_id IS NOT NULL GROUP BY product_id),
st AS (SELECT p.*, sold.sold,
              CAST(CASE WHEN lower(p.category) = 'merch' AND sold.sold IS NOT NULL THEN p.stock_qty - sold.sold
                        ELSE p.stock_qty END AS BIGINT) AS new_stock
       FROM p LEFT JOIN sold USING (product_id))
SELECT product_id, sku, new_stock AS stock_qty FROM st
