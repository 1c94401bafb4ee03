WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, unit_price FROM order_items)
SELECT order_item_id, product_id, order_date AS sold_at, unit_price, list_price,
       CAST(unit_price - list_price AS DECIMAL(11,2)) AS difference
FROM (SELECT l.*, o.order_date,
             (SELECT p.unit_price FROM price_changes p WHERE p.product_id = l.product_id AND p.valid_from <= o.order_date
              ORDER BY p.valid_from DESC, p.price_change_id DESC LIMIT 1) AS list_price
      FROM l JOIN o USING (order_id))
