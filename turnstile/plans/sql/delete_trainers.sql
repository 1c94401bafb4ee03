-- Trainers without a hire date: blocked when a class names them, else reviews detached.
WITH r AS (SELECT DISTINCT trainer_id FROM trainers WHERE hire_date IS NULL),
b AS (SELECT trainer_id FROM r WHERE trainer_id IN (SELECT trainer_id FROM gym_classes WHERE trainer_id IS NOT NULL)),
rv AS (SELECT trainer_id, COUNT(DISTINCT review_id) AS n FROM reviews GROUP BY 1)
SELECT r.trainer_id, CASE WHEN r.trainer_id IN (SELECT trainer_id FROM b) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN r.trainer_id IN (SELECT trainer_id FROM b) THEN 0 ELSE COALESCE(rv.n, 0) END AS reviews_detached
FROM r LEFT JOIN rv USING (trainer_id) ORDER BY r.trainer_id
