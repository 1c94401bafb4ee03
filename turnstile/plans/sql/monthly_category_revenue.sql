-- Line revenue and units per order month and category, tax excluded.
WITH li AS (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
p AS (SELECT DISTINCT product_id, category FROM products)
SELECT strftime(o.order_date, '%Y-%m') AS ym,
       CASE lower(p.category) WHEN 'merch' THEN 'Merch' WHEN 'membership' THEN 'Membership'
            WHEN 'class' THEN 'Class' ELSE p.category END AS category,
       CAST(SUM(li.qty * li.unit_price) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(li.qty) AS BIGINT) AS units
FROM li JOIN o ON o.order_id = li.order_id JOIN p ON p.product_id = li.product_id
GROUP BY 1, 2
