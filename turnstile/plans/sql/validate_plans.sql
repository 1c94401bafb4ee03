-- Every rule a raw plans row breaks, one row per id and rule.
WITH c AS (SELECT plan_id, COUNT(*) AS n FROM plans GROUP BY plan_id),
d AS (SELECT DISTINCT * FROM plans)
SELECT DISTINCT * FROM (
SELECT plan_id, 'repeat' AS rule FROM c WHERE n > 1
UNION ALL SELECT plan_id, 'null:plan_name' FROM d WHERE plan_name IS NULL
UNION ALL SELECT plan_id, 'null:monthly_fee' FROM d WHERE monthly_fee IS NULL
UNION ALL SELECT plan_id, 'null:is_active' FROM d WHERE is_active IS NULL
UNION ALL SELECT plan_id, 'null:created_at' FROM d WHERE created_at IS NULL
UNION ALL SELECT plan_id, 'length:plan_name' FROM d WHERE length(plan_name) > 100
UNION ALL SELECT plan_id, 'length:description' FROM d WHERE length(description) > 255
UNION ALL SELECT plan_id, 'check:monthly_fee' FROM d WHERE monthly_fee < 0
) v
ORDER BY 1, 2
