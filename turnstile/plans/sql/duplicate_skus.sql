-- Products sharing a folded SKU, with the lowest id of the group.
WITH p AS (SELECT DISTINCT product_id, sku, lower(strip_accents(sku)) AS f FROM products),
g AS (SELECT f, MIN(product_id) AS keeper FROM p GROUP BY f HAVING COUNT(*) >= 2)
SELECT p.product_id, p.sku, g.keeper FROM p JOIN g USING (f)
