-- Child rows whose non-null foreign key names no parent, one row per table, column and child id.
SELECT DISTINCT * FROM (
  SELECT 'members' AS table_name, 'plan_id' AS column_name, member_id AS row_id, plan_id AS missing_id
    FROM members WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans)
  UNION ALL SELECT 'gym_classes', 'trainer_id', class_id, trainer_id
    FROM gym_classes WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers)
  UNION ALL SELECT 'class_bookings', 'class_id', booking_id, class_id
    FROM class_bookings WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes)
  UNION ALL SELECT 'class_bookings', 'member_id', booking_id, member_id
    FROM class_bookings WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'check_ins', 'member_id', check_in_id, member_id
    FROM check_ins WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'shop_orders', 'member_id', order_id, member_id
    FROM shop_orders WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id
    FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id
    FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'reviews', 'member_id', review_id, member_id
    FROM reviews WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
  UNION ALL SELECT 'reviews', 'class_id', review_id, class_id
    FROM reviews WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes)
  UNION ALL SELECT 'reviews', 'trainer_id', review_id, trainer_id
    FROM reviews WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers)
) o ORDER BY 1, 2, 3
