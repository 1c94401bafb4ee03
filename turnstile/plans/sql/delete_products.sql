-- Inactive products: blocked when any line sold them; lines naming each.
WITH r AS (SELECT DISTINCT product_id FROM products WHERE NOT is_active),
l AS (SELECT product_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1)
SELECT r.product_id, CASE WHEN l.n > 0 THEN 'blocked' ELSE 'deleted' END AS outcome, COALESCE(l.n, 0) AS lines
FROM r LEFT JOIN l USING (product_id) ORDER BY r.product_id
