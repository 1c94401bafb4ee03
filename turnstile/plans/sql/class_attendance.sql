-- Open bookings, attendances and attendance rate (1 place, half up) per class.
WITH b AS (SELECT DISTINCT booking_id, class_id, lower(status) AS st FROM class_bookings),
g AS (SELECT class_id,
             SUM(CASE WHEN st = 'booked' THEN 1 ELSE 0 END) AS booked,
             SUM(CASE WHEN st = 'attended' THEN 1 ELSE 0 END) AS attended,
             SUM(CASE WHEN st IN ('booked', 'attended', 'no_show') THEN 1 ELSE 0 END) AS den
      FROM b GROUP BY class_id),
c AS (SELECT DISTINCT class_id, class_name FROM gym_classes)
SELECT c.class_id, c.class_name, CAST(g.booked AS BIGINT) AS booked, CAST(g.attended AS BIGINT) AS attended,
       CASE WHEN g.den > 0 THEN CAST(CAST((2 * 1000 * g.attended + g.den) // (2 * g.den) AS DECIMAL(20,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(8,1)) END
         AS attend_rate_pct
FROM c LEFT JOIN g ON g.class_id = c.class_id
ORDER BY attend_rate_pct DESC NULLS LAST, class_id
