-- Member months whose visits fell to half or less of the mean of the three months before.
WITH c AS (SELECT DISTINCT check_in_id, member_id, check_in_time FROM check_ins WHERE check_in_time IS NOT NULL),
v AS (SELECT member_id, year(check_in_time) * 12 + month(check_in_time) - 1 AS m, COUNT(*) AS visits
      FROM c GROUP BY 1, 2),
months AS (SELECT DISTINCT m FROM v),
b AS (SELECT member_id, m, SUM(visits) AS prior FROM (
        SELECT member_id, m + 1 AS m, visits FROM v
        UNION ALL SELECT member_id, m + 2, visits FROM v
        UNION ALL SELECT member_id, m + 3, visits FROM v) s GROUP BY 1, 2),
j AS (SELECT b.member_id, b.m, COALESCE(v.visits, 0) AS visits, b.prior
      FROM b LEFT JOIN v ON v.member_id = b.member_id AND v.m = b.m
      WHERE b.m IN (SELECT m FROM months))
SELECT member_id, printf('%04d-%02d', m // 12, m % 12 + 1) AS ym, CAST(visits AS BIGINT) AS visits,
       CAST(CAST((2 * prior * 100 + 3) // 6 AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS baseline,
       CAST(CAST((2 * (prior - 3 * visits) * 1000 + prior) // (2 * prior) AS DECIMAL(20,0)) * CAST(0.1 AS DECIMAL(2,1))
            AS DECIMAL(5,1)) AS drop_pct
FROM j WHERE visits * 6 <= prior ORDER BY 1, 2
