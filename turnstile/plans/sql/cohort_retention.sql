-- Active cohort members per start month and month offset.
WITH m AS (SELECT DISTINCT member_id, date_trunc('month', start_date) AS cm FROM members WHERE start_date IS NOT NULL),
sz AS (SELECT cm, COUNT(*) AS cohort_size FROM m GROUP BY cm),
a AS (SELECT DISTINCT member_id, date_trunc('month', check_in_time) AS am FROM check_ins WHERE check_in_time IS NOT NULL),
j AS (SELECT m.cm, CAST((year(a.am) * 12 + month(a.am)) - (year(m.cm) * 12 + month(m.cm)) AS INTEGER) AS k, m.member_id
      FROM a JOIN m USING (member_id))
SELECT strftime(j.cm, '%Y-%m') AS cohort, j.k, sz.cohort_size, COUNT(*) AS active
FROM j JOIN sz USING (cm) WHERE j.k >= 0 GROUP BY j.cm, j.k, sz.cohort_size
