-- Verdict of each distinct review under the review-target rule.
SELECT DISTINCT review_id,
       CASE WHEN (lower(target_type) = 'class' AND class_id IS NOT NULL AND trainer_id IS NULL)
              OR (lower(target_type) = 'trainer' AND trainer_id IS NOT NULL AND class_id IS NULL)
            THEN 'accepted' ELSE 'rejected' END AS verdict
FROM reviews ORDER BY review_id
