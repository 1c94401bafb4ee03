-- Line revenue per category, tax excluded; priced lines of existing products.
WITH li AS (SELECT DISTINCT * FROM order_items WHERE unit_price IS NOT NULL),
p AS (SELECT DISTINCT product_id, category FROM products)
SELECT CASE lower(p.category) WHEN 'merch' THEN 'Merch' WHEN 'membership' THEN 'Membership'
            WHEN 'class' THEN 'Class' ELSE p.category END AS category,
       CAST(SUM(li.qty * li.unit_price) AS DECIMAL(22,2)) AS revenue
FROM li JOIN p ON p.product_id = li.product_id
GROUP BY 1 ORDER BY revenue DESC
