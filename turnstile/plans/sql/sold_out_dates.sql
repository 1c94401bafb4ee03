WITH p AS (SELECT DISTINCT product_id, sku, stock_qty FROM products WHERE lower(category) = 'merch'),
l AS (
    SELECT i.product_id, i.order_item_id, o.order_date, i.qty
    FROM (SELECT DISTINCT order_item_id, order_id, product_id, qty FROM order_items) i
    JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders) o USING (order_id)),
r AS (
    SELECT p.product_id, l.order_date, l.order_item_id,
           p.stock_qty - sum(l.qty) OVER (PARTITION BY l.product_id ORDER BY l.order_date, l.order_item_id ROWS UNBOUNDED PRECEDING) AS remaining
    FROM l JOIN p USING (product_id)),
f AS (
    SELECT product_id, order_date, order_item_id FROM r WHERE remaining <= 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date, order_item_id) = 1)
SELECT p.product_id, p.sku, CASE WHEN stock_qty > 0 THEN f.order_date END AS sold_out_at,
       CASE WHEN stock_qty > 0 THEN f.order_item_id END AS order_item_id,
       CAST(stock_qty - coalesce((SELECT sum(qty) FROM l WHERE l.product_id = p.product_id), 0) AS BIGINT) AS stock_left
FROM p LEFT JOIN f USING (product_id)
WHERE stock_qty <= 0 OR f.order_item_id IS NOT NULL
