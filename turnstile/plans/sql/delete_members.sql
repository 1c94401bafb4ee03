-- Cancelled members: blocked when an order names them, else counts of what goes with them.
WITH r AS (SELECT DISTINCT member_id FROM members WHERE lower(status) = 'cancelled'),
b AS (SELECT member_id FROM r WHERE member_id IN (SELECT member_id FROM shop_orders WHERE member_id IS NOT NULL)),
d AS (SELECT member_id FROM r WHERE member_id NOT IN (SELECT member_id FROM b)),
cb AS (SELECT member_id, COUNT(DISTINCT booking_id) AS n FROM class_bookings WHERE member_id IN (SELECT member_id FROM d) GROUP BY 1),
ci AS (SELECT member_id, COUNT(DISTINCT check_in_id) AS n FROM check_ins WHERE member_id IN (SELECT member_id FROM d) GROUP BY 1),
rv AS (SELECT member_id, COUNT(DISTINCT review_id) AS n FROM reviews WHERE member_id IN (SELECT member_id FROM d) GROUP BY 1)
SELECT r.member_id, CASE WHEN r.member_id IN (SELECT member_id FROM b) THEN 'blocked' ELSE 'deleted' END AS outcome,
       COALESCE(cb.n, 0) AS bookings_removed, COALESCE(ci.n, 0) AS check_ins_removed, COALESCE(rv.n, 0) AS reviews_removed
FROM r LEFT JOIN cb USING (member_id) LEFT JOIN ci USING (member_id) LEFT JOIN rv USING (member_id)
ORDER BY r.member_id
