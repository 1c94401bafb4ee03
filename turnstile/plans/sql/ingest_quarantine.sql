-- Every (table, id, rule) a raw batch breaks, foreign keys against raw parents.
WITH c_plans AS (SELECT plan_id, COUNT(*) AS n FROM plans GROUP BY plan_id),
d_plans AS (SELECT DISTINCT * FROM plans),
v_plans AS (SELECT DISTINCT * FROM (
SELECT plan_id, 'repeat' AS rule FROM c_plans WHERE n > 1
UNION ALL SELECT plan_id, 'null:plan_name' FROM d_plans WHERE plan_name IS NULL
UNION ALL SELECT plan_id, 'null:monthly_fee' FROM d_plans WHERE monthly_fee IS NULL
UNION ALL SELECT plan_id, 'null:is_active' FROM d_plans WHERE is_active IS NULL
UNION ALL SELECT plan_id, 'null:created_at' FROM d_plans WHERE created_at IS NULL
UNION ALL SELECT plan_id, 'length:plan_name' FROM d_plans WHERE length(plan_name) > 100
UNION ALL SELECT plan_id, 'length:description' FROM d_plans WHERE length(description) > 255
UNION ALL SELECT plan_id, 'check:monthly_fee' FROM d_plans WHERE monthly_fee < 0
) v),
c_products AS (SELECT product_id, COUNT(*) AS n FROM products GROUP BY product_id),
d_products AS (SELECT DISTINCT * FROM products),
v_products AS (SELECT DISTINCT * FROM (
SELECT product_id, 'repeat' AS rule FROM c_products WHERE n > 1
UNION ALL SELECT product_id, 'null:sku' FROM d_products WHERE sku IS NULL
UNION ALL SELECT product_id, 'null:product_name' FROM d_products WHERE product_name IS NULL
UNION ALL SELECT product_id, 'null:category' FROM d_products WHERE category IS NULL
UNION ALL SELECT product_id, 'null:unit_price' FROM d_products WHERE unit_price IS NULL
UNION ALL SELECT product_id, 'null:stock_qty' FROM d_products WHERE stock_qty IS NULL
UNION ALL SELECT product_id, 'null:is_active' FROM d_products WHERE is_active IS NULL
UNION ALL SELECT product_id, 'null:created_at' FROM d_products WHERE created_at IS NULL
UNION ALL SELECT product_id, 'length:sku' FROM d_products WHERE length(sku) > 64
UNION ALL SELECT product_id, 'length:product_name' FROM d_products WHERE length(product_name) > 160
UNION ALL SELECT product_id, 'check:unit_price' FROM d_products WHERE unit_price < 0
UNION ALL SELECT product_id, 'check:unit_cost' FROM d_products WHERE unit_cost < 0
UNION ALL SELECT product_id, 'label:category' FROM d_products WHERE category IS NOT NULL AND lower(category) NOT IN ('merch', 'membership', 'class')
UNION ALL SELECT product_id, 'unique:sku' FROM (SELECT product_id, lower(strip_accents(sku)) AS u0, MIN(product_id) OVER (PARTITION BY u0) AS keeper FROM d_products) x WHERE u0 IS NOT NULL AND product_id <> keeper
) v),
c_trainers AS (SELECT trainer_id, COUNT(*) AS n FROM trainers GROUP BY trainer_id),
d_trainers AS (SELECT DISTINCT * FROM trainers),
v_trainers AS (SELECT DISTINCT * FROM (
SELECT trainer_id, 'repeat' AS rule FROM c_trainers WHERE n > 1
UNION ALL SELECT trainer_id, 'null:first_name' FROM d_trainers WHERE first_name IS NULL
UNION ALL SELECT trainer_id, 'null:last_name' FROM d_trainers WHERE last_name IS NULL
UNION ALL SELECT trainer_id, 'null:created_at' FROM d_trainers WHERE created_at IS NULL
UNION ALL SELECT trainer_id, 'length:first_name' FROM d_trainers WHERE length(first_name) > 80
UNION ALL SELECT trainer_id, 'length:last_name' FROM d_trainers WHERE length(last_name) > 80
UNION ALL SELECT trainer_id, 'length:email' FROM d_trainers WHERE length(email) > 160
UNION ALL SELECT trainer_id, 'length:phone' FROM d_trainers WHERE length(phone) > 40
UNION ALL SELECT trainer_id, 'check:hourly_rate' FROM d_trainers WHERE hourly_rate < 0
) v),
c_gym_classes AS (SELECT class_id, COUNT(*) AS n FROM gym_classes GROUP BY class_id),
d_gym_classes AS (SELECT DISTINCT * FROM gym_classes),
v_gym_classes AS (SELECT DISTINCT * FROM (
SELECT class_id, 'repeat' AS rule FROM c_gym_classes WHERE n > 1
UNION ALL SELECT class_id, 'null:class_name' FROM d_gym_classes WHERE class_name IS NULL
UNION ALL SELECT class_id, 'null:trainer_id' FROM d_gym_classes WHERE trainer_id IS NULL
UNION ALL SELECT class_id, 'null:capacity' FROM d_gym_classes WHERE capacity IS NULL
UNION ALL SELECT class_id, 'null:start_time' FROM d_gym_classes WHERE start_time IS NULL
UNION ALL SELECT class_id, 'null:end_time' FROM d_gym_classes WHERE end_time IS NULL
UNION ALL SELECT class_id, 'null:created_at' FROM d_gym_classes WHERE created_at IS NULL
UNION ALL SELECT class_id, 'length:class_name' FROM d_gym_classes WHERE length(class_name) > 120
UNION ALL SELECT class_id, 'length:room' FROM d_gym_classes WHERE length(room) > 60
UNION ALL SELECT class_id, 'range:capacity' FROM d_gym_classes WHERE capacity < 0 OR capacity > 4294967295
UNION ALL SELECT class_id, 'check:end_time' FROM d_gym_classes WHERE end_time <= start_time
UNION ALL SELECT class_id, 'label:difficulty' FROM d_gym_classes WHERE difficulty IS NOT NULL AND lower(difficulty) NOT IN ('beginner', 'intermediate', 'advanced')
UNION ALL SELECT class_id, 'orphan:trainer_id' FROM d_gym_classes WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL)
) v),
c_members AS (SELECT member_id, COUNT(*) AS n FROM members GROUP BY member_id),
d_members AS (SELECT DISTINCT * FROM members),
v_members AS (SELECT DISTINCT * FROM (
SELECT member_id, 'repeat' AS rule FROM c_members WHERE n > 1
UNION ALL SELECT member_id, 'null:first_name' FROM d_members WHERE first_name IS NULL
UNION ALL SELECT member_id, 'null:last_name' FROM d_members WHERE last_name IS NULL
UNION ALL SELECT member_id, 'null:email' FROM d_members WHERE email IS NULL
UNION ALL SELECT member_id, 'null:status' FROM d_members WHERE status IS NULL
UNION ALL SELECT member_id, 'null:visit_count' FROM d_members WHERE visit_count IS NULL
UNION ALL SELECT member_id, 'null:created_at' FROM d_members WHERE created_at IS NULL
UNION ALL SELECT member_id, 'length:first_name' FROM d_members WHERE length(first_name) > 80
UNION ALL SELECT member_id, 'length:last_name' FROM d_members WHERE length(last_name) > 80
UNION ALL SELECT member_id, 'length:email' FROM d_members WHERE length(email) > 160
UNION ALL SELECT member_id, 'length:phone' FROM d_members WHERE length(phone) > 40
UNION ALL SELECT member_id, 'range:visit_count' FROM d_members WHERE visit_count < 0 OR visit_count > 4294967295
UNION ALL SELECT member_id, 'label:status' FROM d_members WHERE status IS NOT NULL AND lower(status) NOT IN ('active', 'on_hold', 'cancelled')
UNION ALL SELECT member_id, 'unique:email' FROM (SELECT member_id, lower(strip_accents(email)) AS u0, MIN(member_id) OVER (PARTITION BY u0) AS keeper FROM d_members) x WHERE u0 IS NOT NULL AND member_id <> keeper
UNION ALL SELECT member_id, 'orphan:plan_id' FROM d_members WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
) v),
c_class_bookings AS (SELECT booking_id, COUNT(*) AS n FROM class_bookings GROUP BY booking_id),
d_class_bookings AS (SELECT DISTINCT * FROM class_bookings),
v_class_bookings AS (SELECT DISTINCT * FROM (
SELECT booking_id, 'repeat' AS rule FROM c_class_bookings WHERE n > 1
UNION ALL SELECT booking_id, 'null:class_id' FROM d_class_bookings WHERE class_id IS NULL
UNION ALL SELECT booking_id, 'null:member_id' FROM d_class_bookings WHERE member_id IS NULL
UNION ALL SELECT booking_id, 'null:booked_at' FROM d_class_bookings WHERE booked_at IS NULL
UNION ALL SELECT booking_id, 'null:status' FROM d_class_bookings WHERE status IS NULL
UNION ALL SELECT booking_id, 'label:status' FROM d_class_bookings WHERE status IS NOT NULL AND lower(status) NOT IN ('booked', 'cancelled', 'attended', 'no_show')
UNION ALL SELECT booking_id, 'unique:class_member' FROM (SELECT booking_id, class_id AS u0, member_id AS u1, MIN(booking_id) OVER (PARTITION BY u0, u1) AS keeper FROM d_class_bookings) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND booking_id <> keeper
UNION ALL SELECT booking_id, 'orphan:class_id' FROM d_class_bookings WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes WHERE class_id IS NOT NULL)
UNION ALL SELECT booking_id, 'orphan:member_id' FROM d_class_bookings WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v),
c_check_ins AS (SELECT check_in_id, COUNT(*) AS n FROM check_ins GROUP BY check_in_id),
d_check_ins AS (SELECT DISTINCT * FROM check_ins),
v_check_ins AS (SELECT DISTINCT * FROM (
SELECT check_in_id, 'repeat' AS rule FROM c_check_ins WHERE n > 1
UNION ALL SELECT check_in_id, 'null:member_id' FROM d_check_ins WHERE member_id IS NULL
UNION ALL SELECT check_in_id, 'null:check_in_time' FROM d_check_ins WHERE check_in_time IS NULL
UNION ALL SELECT check_in_id, 'length:location' FROM d_check_ins WHERE length(location) > 100
UNION ALL SELECT check_in_id, 'orphan:member_id' FROM d_check_ins WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v),
c_shop_orders AS (SELECT order_id, COUNT(*) AS n FROM shop_orders GROUP BY order_id),
d_shop_orders AS (SELECT DISTINCT * FROM shop_orders),
v_shop_orders AS (SELECT DISTINCT * FROM (
SELECT order_id, 'repeat' AS rule FROM c_shop_orders WHERE n > 1
UNION ALL SELECT order_id, 'null:member_id' FROM d_shop_orders WHERE member_id IS NULL
UNION ALL SELECT order_id, 'null:order_date' FROM d_shop_orders WHERE order_date IS NULL
UNION ALL SELECT order_id, 'null:status' FROM d_shop_orders WHERE status IS NULL
UNION ALL SELECT order_id, 'null:subtotal' FROM d_shop_orders WHERE subtotal IS NULL
UNION ALL SELECT order_id, 'null:tax_amount' FROM d_shop_orders WHERE tax_amount IS NULL
UNION ALL SELECT order_id, 'null:created_at' FROM d_shop_orders WHERE created_at IS NULL
UNION ALL SELECT order_id, 'label:status' FROM d_shop_orders WHERE status IS NOT NULL AND lower(status) NOT IN ('new', 'paid', 'cancelled')
UNION ALL SELECT order_id, 'label:payment_method' FROM d_shop_orders WHERE payment_method IS NOT NULL AND lower(payment_method) NOT IN ('cash', 'card', 'online')
UNION ALL SELECT order_id, 'orphan:member_id' FROM d_shop_orders WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v),
c_order_items AS (SELECT order_item_id, COUNT(*) AS n FROM order_items GROUP BY order_item_id),
d_order_items AS (SELECT DISTINCT * FROM order_items),
v_order_items AS (SELECT DISTINCT * FROM (
SELECT order_item_id, 'repeat' AS rule FROM c_order_items WHERE n > 1
UNION ALL SELECT order_item_id, 'null:order_id' FROM d_order_items WHERE order_id IS NULL
UNION ALL SELECT order_item_id, 'null:product_id' FROM d_order_items WHERE product_id IS NULL
UNION ALL SELECT order_item_id, 'null:qty' FROM d_order_items WHERE qty IS NULL
UNION ALL SELECT order_item_id, 'null:unit_price' FROM d_order_items WHERE unit_price IS NULL
UNION ALL SELECT order_item_id, 'length:description' FROM d_order_items WHERE length(description) > 200
UNION ALL SELECT order_item_id, 'range:qty' FROM d_order_items WHERE qty < 0 OR qty > 4294967295
UNION ALL SELECT order_item_id, 'range:line_total' FROM d_order_items WHERE qty * unit_price > 9999999999.99
UNION ALL SELECT order_item_id, 'check:unit_price' FROM d_order_items WHERE unit_price < 0
UNION ALL SELECT order_item_id, 'orphan:order_id' FROM d_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT order_item_id, 'orphan:product_id' FROM d_order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
) v),
c_reviews AS (SELECT review_id, COUNT(*) AS n FROM reviews GROUP BY review_id),
d_reviews AS (SELECT DISTINCT * FROM reviews),
v_reviews AS (SELECT DISTINCT * FROM (
SELECT review_id, 'repeat' AS rule FROM c_reviews WHERE n > 1
UNION ALL SELECT review_id, 'null:member_id' FROM d_reviews WHERE member_id IS NULL
UNION ALL SELECT review_id, 'null:target_type' FROM d_reviews WHERE target_type IS NULL
UNION ALL SELECT review_id, 'null:rating' FROM d_reviews WHERE rating IS NULL
UNION ALL SELECT review_id, 'null:created_at' FROM d_reviews WHERE created_at IS NULL
UNION ALL SELECT review_id, 'length:comment' FROM d_reviews WHERE length(comment) > 400
UNION ALL SELECT review_id, 'check:rating' FROM d_reviews WHERE rating < 1 OR rating > 5
UNION ALL SELECT review_id, 'label:target_type' FROM d_reviews WHERE target_type IS NOT NULL AND lower(target_type) NOT IN ('class', 'trainer')
UNION ALL SELECT review_id, 'target' FROM d_reviews WHERE (lower(target_type) = 'class' AND (class_id IS NULL OR trainer_id IS NOT NULL)) OR (lower(target_type) = 'trainer' AND (trainer_id IS NULL OR class_id IS NOT NULL))
UNION ALL SELECT review_id, 'unique:member_class' FROM (SELECT review_id, member_id AS u0, lower(target_type) AS u1, class_id AS u2, MIN(review_id) OVER (PARTITION BY u0, u1, u2) AS keeper FROM d_reviews) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL AND review_id <> keeper
UNION ALL SELECT review_id, 'unique:member_trainer' FROM (SELECT review_id, member_id AS u0, lower(target_type) AS u1, trainer_id AS u2, MIN(review_id) OVER (PARTITION BY u0, u1, u2) AS keeper FROM d_reviews) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL AND review_id <> keeper
UNION ALL SELECT review_id, 'orphan:member_id' FROM d_reviews WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL SELECT review_id, 'orphan:class_id' FROM d_reviews WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes WHERE class_id IS NOT NULL)
UNION ALL SELECT review_id, 'orphan:trainer_id' FROM d_reviews WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL)
) v),
quarantine AS (
SELECT 'plans' AS table_name, plan_id AS row_id, rule FROM v_plans
UNION ALL SELECT 'products' AS table_name, product_id AS row_id, rule FROM v_products
UNION ALL SELECT 'trainers' AS table_name, trainer_id AS row_id, rule FROM v_trainers
UNION ALL SELECT 'gym_classes' AS table_name, class_id AS row_id, rule FROM v_gym_classes
UNION ALL SELECT 'members' AS table_name, member_id AS row_id, rule FROM v_members
UNION ALL SELECT 'class_bookings' AS table_name, booking_id AS row_id, rule FROM v_class_bookings
UNION ALL SELECT 'check_ins' AS table_name, check_in_id AS row_id, rule FROM v_check_ins
UNION ALL SELECT 'shop_orders' AS table_name, order_id AS row_id, rule FROM v_shop_orders
UNION ALL SELECT 'order_items' AS table_name, order_item_id AS row_id, rule FROM v_order_items
UNION ALL SELECT 'reviews' AS table_name, review_id AS row_id, rule FROM v_reviews)
SELECT * FROM quarantine ORDER BY 1, 2, 3
