-- Every rule a raw trainers row breaks, one row per id and rule.
WITH c AS (SELECT trainer_id, COUNT(*) AS n FROM trainers GROUP BY trainer_id),
d AS (SELECT DISTINCT * FROM trainers)
SELECT DISTINCT * FROM (
SELECT trainer_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT trainer_id, 'null:first_name' FROM d WHERE first_name IS NULL
UNION ALL SELECT trainer_id, 'null:last_name' FROM d WHERE last_name IS NULL
UNION ALL SELECT trainer_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT trainer_id, 'length:first_name' FROM d WHERE length(first_name) > 80
UNION ALL SELECT trainer_id, 'length:last_name' FROM d WHERE length(last_name) > 80
UNION ALL SELECT trainer_id, 'length:email' FROM d WHERE length(email) > 160
UNION ALL SELECT trainer_id, 'length:phone' FROM d WHERE length(phone) > 40
UNION ALL SELECT trainer_id, 'check:hourly_rate' FROM d WHERE hourly_rate < 0
) v
ORDER BY 1, 2
