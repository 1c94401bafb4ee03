-- Distinct first-column ids per table whose member is on hold (and so renumbered).
WITH k AS (SELECT DISTINCT member_id FROM members WHERE lower(status) = 'on_hold'),
c AS (
  SELECT 'members' AS table_name, COUNT(DISTINCT member_id) AS rows_changed FROM members WHERE member_id IN (SELECT member_id FROM k)
  UNION ALL SELECT 'class_bookings', COUNT(DISTINCT booking_id) FROM class_bookings WHERE member_id IN (SELECT member_id FROM k)
  UNION ALL SELECT 'check_ins', COUNT(DISTINCT check_in_id) FROM check_ins WHERE member_id IN (SELECT member_id FROM k)
  UNION ALL SELECT 'shop_orders', COUNT(DISTINCT order_id) FROM shop_orders WHERE member_id IN (SELECT member_id FROM k)
  UNION ALL SELECT 'reviews', COUNT(DISTINCT review_id) FROM reviews WHERE member_id IN (SELECT member_id FROM k))
SELECT table_name, CAST(rows_changed AS BIGINT) AS rows_changed FROM c ORDER BY table_name
