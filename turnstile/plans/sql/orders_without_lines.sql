-- Orders no line names, with stored amounts.
SELECT DISTINCT order_id, member_id, order_date, status, subtotal, tax_amount FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
