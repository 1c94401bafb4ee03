-- Mean rating (2 places, half up, in integer arithmetic) and count per reviewed trainer.
WITH r AS (SELECT DISTINCT review_id, trainer_id, rating FROM reviews
           WHERE lower(target_type) = 'trainer' AND trainer_id IS NOT NULL),
t AS (SELECT DISTINCT trainer_id, first_name, last_name FROM trainers),
g AS (SELECT trainer_id, SUM(rating) AS s, COUNT(*) AS n FROM r GROUP BY trainer_id)
SELECT t.trainer_id, t.first_name || ' ' || t.last_name AS trainer,
       CAST(CAST((2 * g.s * 100 + g.n) // (2 * g.n) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(8,2)) AS avg_rating, g.n
FROM g JOIN t ON t.trainer_id = g.trainer_id
ORDER BY avg_rating DESC, n DESC, trainer_id
