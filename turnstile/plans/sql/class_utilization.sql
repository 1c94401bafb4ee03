-- Seats, live bookings, fill rate (1 place, half up) and overbooked sessions per trainer and month.
WITH b AS (SELECT class_id, COUNT(*) AS live FROM (SELECT DISTINCT booking_id, class_id, status FROM class_bookings)
           WHERE lower(status) IN ('booked', 'attended', 'no_show') GROUP BY class_id),
c AS (SELECT DISTINCT class_id, trainer_id, capacity, start_time FROM gym_classes),
j AS (SELECT c.*, COALESCE(b.live, 0) AS live FROM c LEFT JOIN b USING (class_id)),
g AS (SELECT trainer_id, strftime(start_time, '%Y-%m') AS ym, COUNT(*) AS sessions, SUM(capacity) AS seats,
             SUM(live) AS live_bookings, SUM(CASE WHEN live > capacity THEN 1 ELSE 0 END) AS overbooked
      FROM j GROUP BY 1, 2)
SELECT trainer_id, ym, sessions, CAST(seats AS BIGINT) AS seats, CAST(live_bookings AS BIGINT) AS live_bookings,
       CASE WHEN seats > 0 THEN CAST(CAST((2 * 1000 * live_bookings + seats) // (2 * seats) AS DECIMAL(20,0))
                                     * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(10,1)) END AS fill_rate_pct,
       CAST(overbooked AS BIGINT) AS overbooked
FROM g ORDER BY 1, 2
