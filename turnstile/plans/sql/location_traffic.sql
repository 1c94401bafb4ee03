-- Timed check-ins per cleaned entrance and hour of day.
WITH c AS (SELECT DISTINCT check_in_id, location, check_in_time FROM check_ins WHERE check_in_time IS NOT NULL)
SELECT lower(strip_accents(regexp_replace(trim(location), '\s+', ' ', 'g'))) AS location_key,
       CAST(hour(check_in_time) AS INTEGER) AS hour, COUNT(*) AS check_ins
FROM c GROUP BY 1, 2
