-- Lines priced away from the catalogue.
WITH l AS (SELECT DISTINCT order_item_id, product_id, unit_price FROM order_items WHERE unit_price IS NOT NULL),
p AS (SELECT DISTINCT product_id, unit_price FROM products)
SELECT l.order_item_id, l.product_id, l.unit_price AS line_price, p.unit_price AS catalogue_price,
       CAST(l.unit_price - p.unit_price AS DECIMAL(11,2)) AS difference
FROM l JOIN p USING (product_id) WHERE l.unit_price <> p.unit_price
