-- Cancelled orders with the number of lines removed.
WITH r AS (SELECT DISTINCT order_id FROM shop_orders WHERE lower(status) = 'cancelled'),
l AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1)
SELECT r.order_id, COALESCE(l.n, 0) AS lines_removed FROM r LEFT JOIN l USING (order_id) ORDER BY r.order_id
