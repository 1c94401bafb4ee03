-- Units, revenue, cost and margin per month and product, tax excluded.
WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, qty, unit_price FROM order_items WHERE unit_price IS NOT NULL),
o AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS ym FROM shop_orders),
p AS (SELECT DISTINCT product_id, sku, category, unit_cost FROM products),
g AS (SELECT o.ym, l.product_id, SUM(l.qty) AS units, SUM(l.qty * l.unit_price) AS revenue
      FROM l JOIN o USING (order_id) GROUP BY 1, 2)
SELECT g.ym, g.product_id, p.sku,
       CASE lower(p.category) WHEN 'merch' THEN 'Merch' WHEN 'membership' THEN 'Membership'
            WHEN 'class' THEN 'Class' ELSE p.category END AS category,
       CAST(g.units AS BIGINT) AS units, CAST(g.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(g.units * p.unit_cost AS DECIMAL(22,2)) AS cost,
       CAST(g.revenue - g.units * p.unit_cost AS DECIMAL(22,2)) AS margin
FROM g JOIN p USING (product_id) ORDER BY 1, 2
