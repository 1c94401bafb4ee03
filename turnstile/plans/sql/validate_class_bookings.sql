-- Every rule a raw class_bookings row breaks, one row per id and rule.
WITH c AS (SELECT booking_id, COUNT(*) AS n FROM class_bookings GROUP BY booking_id),
d AS (SELECT DISTINCT * FROM class_bookings)
SELECT DISTINCT * FROM (
SELECT booking_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT booking_id, 'null:class_id' FROM d WHERE class_id IS NULL
UNION ALL SELECT booking_id, 'null:member_id' FROM d WHERE member_id IS NULL
UNION ALL SELECT booking_id, 'null:booked_at' FROM d WHERE booked_at IS NULL
UNION ALL SELECT booking_id, 'null:status' FROM d WHERE status IS NULL
UNION ALL SELECT booking_id, 'label:status' FROM d WHERE status IS NOT NULL AND lower(status) NOT IN ('booked', 'cancelled', 'attended', 'no_show')
UNION ALL SELECT booking_id, 'unique:class_member' FROM (SELECT booking_id, class_id AS u0, member_id AS u1, MIN(booking_id) OVER (PARTITION BY u0, u1) AS keeper FROM d) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND booking_id <> keeper
UNION ALL SELECT booking_id, 'orphan:class_id' FROM d WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes WHERE class_id IS NOT NULL)
UNION ALL SELECT booking_id, 'orphan:member_id' FROM d WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
) v
ORDER BY 1, 2
