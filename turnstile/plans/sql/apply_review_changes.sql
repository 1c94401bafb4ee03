WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT DISTINCT * FROM review_changes),
valid AS (
  SELECT c.*, r.member_id, lower(c.target_type) AS kind, coalesce(c.class_id, c.trainer_id) AS target,
         lower(c.target_type) IS DISTINCT FROM lower(r.target_type) OR c.class_id IS DISTINCT FROM r.class_id
           OR c.trainer_id IS DISTINCT FROM r.trainer_id AS moves
  FROM c JOIN r USING (review_id)
  WHERE c.rating BETWEEN 1 AND 5 AND coalesce(length(c.comment), 0) <= 400
    AND ((lower(c.target_type) = 'class' AND c.trainer_id IS NULL AND c.class_id IN (SELECT class_id FROM gym_classes))
      OR (lower(c.target_type) = 'trainer' AND c.class_id IS NULL AND c.trainer_id IN (SELECT trainer_id FROM trainers)))),
counting AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1),
applied AS (
  SELECT * FROM counting a WHERE NOT a.moves OR NOT (
    EXISTS (SELECT 1 FROM r WHERE r.member_id = a.member_id AND r.review_id <> a.review_id AND lower(r.target_type) = a.kind
            AND r.class_id IS NOT DISTINCT FROM a.class_id AND r.trainer_id IS NOT DISTINCT FROM a.trainer_id)
    OR EXISTS (SELECT 1 FROM counting b WHERE b.moves AND b.member_id = a.member_id AND b.kind = a.kind AND b.target = a.target
               AND b.change_id < a.change_id)))
SELECT r.review_id, CASE WHEN a.change_id IS NULL THEN r.target_type ELSE a.kind END AS target_type,
       CASE WHEN a.change_id IS NULL THEN r.class_id ELSE a.class_id END AS class_id,
       CASE WHEN a.change_id IS NULL THEN r.trainer_id ELSE a.trainer_id END AS trainer_id,
       CASE WHEN a.change_id IS NULL THEN r.rating ELSE a.rating END AS rating,
       CASE WHEN a.change_id IS NULL THEN r.comment ELSE a.comment END AS comment, a.change_id
FROM r LEFT JOIN applied a USING (review_id)
