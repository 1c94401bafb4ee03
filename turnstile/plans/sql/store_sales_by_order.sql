WITH o AS (SELECT DISTINCT order_id, member_id, order_date FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_items),
t AS (SELECT order_id, count(*) AS n_lines, CAST(sum(CAST(qty AS DECIMAL(20,0)) * unit_price) AS DECIMAL(22,2)) AS lines_total FROM l GROUP BY order_id)
SELECT o.*, coalesce(n_lines, 0) AS n_lines, lines_total FROM o LEFT JOIN t USING (order_id)
