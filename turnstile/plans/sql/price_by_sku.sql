-- Product id and price of SKU CLS-00001 (a single match).
SELECT 'CLS-00001' AS sku, MIN(product_id) AS product_id, MIN(unit_price) AS unit_price
FROM products WHERE lower(strip_accents(sku)) = 'cls-00001'
