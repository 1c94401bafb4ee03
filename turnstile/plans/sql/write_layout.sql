-- Distinct orders with their month key, as the laid-out table holds them.
SELECT DISTINCT *, strftime(order_date, '%Y-%m') AS ym FROM shop_orders
