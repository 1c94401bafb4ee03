WITH c AS (SELECT DISTINCT class_id, trainer_id, start_time, end_time FROM gym_classes WHERE end_time > start_time),
due AS (
    SELECT 'trainer' AS role, trainer_id AS person_id, class_id, start_time, end_time FROM c
    UNION ALL
    SELECT 'member', member_id, class_id, start_time, end_time
    FROM (SELECT DISTINCT class_id, member_id FROM class_bookings WHERE lower(status) IN ('booked', 'attended', 'no_show'))
    JOIN c USING (class_id))
SELECT a.role, a.person_id, a.class_id, b.class_id AS other_class_id,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM due a JOIN due b ON a.role = b.role AND a.person_id = b.person_id AND a.class_id < b.class_id
WHERE a.start_time < b.end_time AND b.start_time < a.end_time
