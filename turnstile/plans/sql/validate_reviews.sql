-- Every rule a raw reviews row breaks, one row per id and rule.
WITH c AS (SELECT review_id, COUNT(*) AS n FROM reviews GROUP BY review_id),
d AS (SELECT DISTINCT * FROM reviews)
SELECT DISTINCT * FROM (
SELECT review_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT review_id, 'null:member_id' FROM d WHERE member_id IS NULL
UNION ALL SELECT review_id, 'null:target_type' FROM d WHERE target_type IS NULL
UNION ALL SELECT review_id, 'null:rating' FROM d WHERE rating IS NULL
UNION ALL SELECT review_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT review_id, 'length:comment' FROM d WHERE length(comment) > 400
UNION ALL SELECT review_id, 'check:rating' FROM d WHERE rating < 1 OR rating > 5
UNION ALL SELECT review_id, 'label:target_type' FROM d WHERE target_type IS NOT NULL AND lower(target_type) NOT IN ('class', 'trainer')
UNION ALL SELECT review_id, 'target' FROM d WHERE (lower(target_type) = 'class' AND (class_id IS NULL OR trainer_id IS NOT NULL)) OR (lower(target_type) = 'trainer' AND (trainer_id IS NULL OR class_id IS NOT NULL))
UNION ALL SELECT review_id, 'unique:member_class' FROM (SELECT review_id, member_id AS u0, lower(target_type) AS u1, class_id AS u2, MIN(review_id) OVER (PARTITION BY u0, u1, u2) AS keeper FROM d) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL AND review_id <> keeper
UNION ALL SELECT review_id, 'unique:member_trainer' FROM (SELECT review_id, member_id AS u0, lower(target_type) AS u1, trainer_id AS u2, MIN(review_id) OVER (PARTITION BY u0, u1, u2) AS keeper FROM d) x WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL AND review_id <> keeper
UNION ALL SELECT review_id, 'orphan:member_id' FROM d WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL SELECT review_id, 'orphan:class_id' FROM d WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT class_id FROM gym_classes WHERE class_id IS NOT NULL)
UNION ALL SELECT review_id, 'orphan:trainer_id' FROM d WHERE trainer_id IS NOT NULL AND trainer_id NOT IN (SELECT trainer_id FROM trainers WHERE trainer_id IS NOT NULL)
) v
ORDER BY 1, 2
