-- Distinct timed check-ins per day and cleaned entrance.
WITH c AS (SELECT DISTINCT check_in_id, check_in_time, location FROM check_ins WHERE check_in_time IS NOT NULL)
SELECT CAST(check_in_time AS DATE) AS day,
       lower(strip_accents(regexp_replace(trim(location), '\s+', ' ', 'g'))) AS location_key, COUNT(*) AS check_ins
FROM c GROUP BY 1, 2 ORDER BY 1, 2
