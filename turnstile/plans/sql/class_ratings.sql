-- Mean rating (2 places, half up) and count per reviewed class, with its trainer.
WITH r AS (SELECT DISTINCT review_id, class_id, rating FROM reviews
           WHERE lower(target_type) = 'class' AND class_id IS NOT NULL),
c AS (SELECT DISTINCT class_id, class_name, trainer_id FROM gym_classes),
g AS (SELECT class_id, SUM(rating) AS s, COUNT(*) AS n FROM r GROUP BY class_id)
SELECT c.class_id, c.class_name, c.trainer_id,
       CAST(CAST((2 * g.s * 100 + g.n) // (2 * g.n) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(8,2)) AS avg_rating, g.n
FROM g JOIN c ON c.class_id = g.class_id
ORDER BY avg_rating DESC, n DESC, class_id
