-- Every rule a raw products row breaks, one row per id and rule.
WITH c AS (SELECT product_id, COUNT(*) AS n FROM products GROUP BY product_id),
d AS (SELECT DISTINCT * FROM products)
SELECT DISTINCT * FROM (
SELECT product_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT product_id, 'null:sku' FROM d WHERE sku IS NULL
UNION ALL SELECT product_id, 'null:product_name' FROM d WHERE product_name IS NULL
UNION ALL SELECT product_id, 'null:category' FROM d WHERE category IS NULL
UNION ALL SELECT product_id, 'null:unit_price' FROM d WHERE unit_price IS NULL
UNION ALL SELECT product_id, 'null:stock_qty' FROM d WHERE stock_qty IS NULL
UNION ALL SELECT product_id, 'null:is_active' FROM d WHERE is_active IS NULL
UNION ALL SELECT product_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT product_id, 'length:sku' FROM d WHERE length(sku) > 64
UNION ALL SELECT product_id, 'length:product_name' FROM d WHERE length(product_name) > 160
UNION ALL SELECT product_id, 'check:unit_price' FROM d WHERE unit_price < 0
UNION ALL SELECT product_id, 'check:unit_cost' FROM d WHERE unit_cost < 0
UNION ALL SELECT product_id, 'label:category' FROM d WHERE category IS NOT NULL AND lower(category) NOT IN ('merch', 'membership', 'class')
UNION ALL SELECT product_id, 'unique:sku' FROM (SELECT product_id, lower(strip_accents(sku)) AS u0, MIN(product_id) OVER (PARTITION BY u0) AS keeper FROM d) x WHERE u0 IS NOT NULL AND product_id <> keeper
) v
ORDER BY 1, 2
