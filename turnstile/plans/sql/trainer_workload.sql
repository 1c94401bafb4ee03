-- Classes and scheduled hours per trainer and month (hours exact, half up, via integers).
WITH c AS (SELECT DISTINCT class_id, trainer_id, start_time, end_time FROM gym_classes
           WHERE end_time > start_time AND trainer_id IN (SELECT trainer_id FROM trainers)),
g AS (SELECT trainer_id, strftime(start_time, '%Y-%m') AS ym, COUNT(*) AS classes,
             SUM(epoch(end_time) - epoch(start_time)) AS secs FROM c GROUP BY 1, 2)
SELECT trainer_id, ym, classes,
       CAST(CAST((2 * CAST(secs AS BIGINT) * 100 + 3600) // 7200 AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) AS hours
FROM g
