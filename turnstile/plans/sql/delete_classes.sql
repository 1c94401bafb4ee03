-- Classes held before February 2024 with the bookings removed and reviews detached.
WITH r AS (SELECT DISTINCT class_id FROM gym_classes WHERE start_time < TIMESTAMP '2024-02-01 00:00:00'),
cb AS (SELECT class_id, COUNT(DISTINCT booking_id) AS n FROM class_bookings GROUP BY 1),
rv AS (SELECT class_id, COUNT(DISTINCT review_id) AS n FROM reviews GROUP BY 1)
SELECT r.class_id, COALESCE(cb.n, 0) AS bookings_removed, COALESCE(rv.n, 0) AS reviews_detached
FROM r LEFT JOIN cb USING (class_id) LEFT JOIN rv USING (class_id) ORDER BY r.class_id
