-- Classes with more live bookings than capacity.
WITH b AS (SELECT DISTINCT booking_id, class_id FROM class_bookings
           WHERE lower(status) IN ('booked', 'attended', 'no_show')),
g AS (SELECT class_id, COUNT(*) AS live FROM b GROUP BY class_id),
c AS (SELECT DISTINCT class_id, class_name, capacity FROM gym_classes)
SELECT c.class_id, c.class_name, c.capacity, g.live AS live_bookings, g.live - c.capacity AS excess
FROM c JOIN g USING (class_id) WHERE g.live > c.capacity
