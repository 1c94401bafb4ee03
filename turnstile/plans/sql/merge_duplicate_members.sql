WITH m AS (SELECT DISTINCT member_id, visit_count, lower(strip_accents(email)) AS k FROM members),
g AS (SELECT k, min(member_id) AS keeper, count(*) - 1 AS merged, sum(visit_count) AS visits FROM m GROUP BY k HAVING count(*) > 1),
x AS (SELECT m.member_id, g.keeper FROM m JOIN g USING (k)),
b AS (SELECT keeper, count(DISTINCT class_id) AS n FROM class_bookings JOIN x USING (member_id) GROUP BY keeper),
c AS (SELECT keeper, count(DISTINCT check_in_id) AS n FROM check_ins JOIN x USING (member_id) GROUP BY keeper),
o AS (SELECT keeper, count(DISTINCT order_id) AS n FROM shop_orders JOIN x USING (member_id) GROUP BY keeper),
rk AS (SELECT DISTINCT review_id, keeper, lower(target_type) AS kind, class_id, trainer_id FROM reviews JOIN x USING (member_id)),
r AS (SELECT keeper, count(*) AS n FROM rk a
      WHERE NOT EXISTS (SELECT 1 FROM rk b WHERE b.keeper = a.keeper AND b.kind = a.kind AND b.review_id < a.review_id
                        AND (b.class_id = a.class_id OR b.trainer_id = a.trainer_id)) GROUP BY keeper)
SELECT g.keeper AS member_id, g.merged, CAST(g.visits AS BIGINT) AS visit_count, coalesce(b.n, 0) AS bookings,
       coalesce(c.n, 0) AS check_ins, coalesce(o.n, 0) AS orders, coalesce(r.n, 0) AS reviews
FROM g LEFT JOIN b USING (keeper) LEFT JOIN c USING (keeper) LEFT JOIN o USING (keeper) LEFT JOIN r USING (keeper)
