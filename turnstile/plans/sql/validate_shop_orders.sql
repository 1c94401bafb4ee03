-- Every rule a raw shop_orders row breaks, one row per id and rule.
WITH c AS (SELECT order_id, COUNT(*) AS n FROM shop_orders GROUP BY order_id),
d AS (SELECT DISTINCT * FROM shop_orders)
SELECT DISTINCT * FROM (
SELECT order_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT order_id, 'null:member_id' FROM d WHERE member_id IS NULL
UNION ALL SELECT order_id, 'null:order_date' FROM d WHERE order_date IS NULL
UNION ALL SELECT order_id, 'null:status' FROM d WHERE status IS NULL
UNION ALL SELECT order_id, 'null:subtotal' FROM d WHERE subtotal IS NULL
UNION ALL SELECT order_id, 'null:tax_amount' FROM d WHERE tax_amount IS NULL
UNION ALL SELECT order_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT order_id, 'label:status' FROM d WHERE status IS NOT NULL AND lower(status) NOT IN ('new', 'paid', 'cancelled')
UNION ALL SELECT order_id, 'label:payment_method' FROM d WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('cash', 'card', 'online')
UNION ALL SELECT order_id, 'orphan:member_id' FROM d WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v
ORDER BY 1, 2
