-- Members whose e-mail equals the walk-in guest address without case or accents.
SELECT DISTINCT member_id, email, first_name, last_name FROM members
WHERE lower(strip_accents(email)) = 'walkin.guest@example.com'
