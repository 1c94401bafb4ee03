WITH d AS (SELECT DISTINCT * FROM log_archive),
j AS (SELECT *, CASE WHEN json_valid(details) THEN CAST(details AS JSON) END AS js FROM d),
n AS (
  SELECT log_id, record_id AS id FROM j WHERE lower(table_name) = 'orders'
  UNION SELECT log_id, js->>'$.order_id' FROM j WHERE json_type(js, '$.order_id') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
  UNION SELECT log_id, e->>'$' FROM (SELECT log_id, unnest(CAST(js->'$.order_ids' AS JSON[])) AS e FROM j WHERE json_type(js, '$.order_ids') = 'ARRAY')
  WHERE json_type(e) IN ('UBIGINT', 'BIGINT', 'VARCHAR')),
o AS (SELECT DISTINCT log_id, TRY_CAST(id AS BIGINT) AS order_id FROM n WHERE regexp_full_match(id, '[0-9]+'))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY event_time, log_id) AS INT) AS step, log_id, event_time, action
FROM o JOIN d USING (log_id) WHERE order_id IS NOT NULL
