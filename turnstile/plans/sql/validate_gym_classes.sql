-- Every rule a raw gym_classes row breaks, one row per id and rule.
WITH c AS (SELECT class_id, COUNT(*) AS n FROM gym_classes GROUP BY class_id),
d AS (SELECT DISTINCT * FROM gym_classes)
SELECT DISTINCT * FROM (
SELECT class_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT class_id, 'null:class_name' FROM d WHERE class_name IS NULL
UNION ALL SELECT class_id, 'null:trainer_id' FROM d WHERE trainer_id IS NULL
UNION ALL SELECT class_id, 'null:capacity' FROM d WHERE capacity IS NULL
UNION ALL SELECT class_id, 'null:start_time' FROM d WHERE start_time IS NULL
UNION ALL SELECT class_id, 'null:end_time' FROM d WHERE end_time IS NULL
UNION ALL SELECT class_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT class_id, 'length:class_name' FROM d WHERE length(class_name) > 120
UNION ALL SELECT class_id, 'length:room' FROM d WHERE length(room) > 60
UNION ALL SELECT class_id, 'range:capacity' FROM d WHERE capacity < 0 OR capacity > 4294967295
UNION ALL SELECT class_id, 'check:end_time' FROM d WHERE end_time <= start_time
UNION ALL SELECT class_id, 'label:difficulty' FROM d WHERE difficulty IS NOT NULL AND lower(difficulty) NOT IN ('beginner', 'intermediate', 'advanced')
UNION ALL SELECT class_id, 'orphan:trainer_id' FROM d WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL)
) v
ORDER BY 1, 2
