-- Class and member pairs under two or more booking ids.
WITH b AS (SELECT DISTINCT booking_id, class_id, member_id, status FROM class_bookings)
SELECT class_id, member_id, COUNT(*) AS bookings, MIN(booking_id) AS first_booking_id,
       list_sort(list_distinct(list(lower(status)))) AS statuses
FROM b GROUP BY class_id, member_id HAVING COUNT(*) >= 2
