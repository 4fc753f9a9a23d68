-- Review state of every catalog id on 2024-01-16 00:00:00.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id),
v AS (SELECT * FROM d WHERE reviewer IS NOT NULL AND trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) <> ''
      AND discovery_id IN (SELECT id FROM data_discovery) AND "at" <= TIMESTAMP '2024-01-16 00:00:00'),
l AS (SELECT discovery_id AS id, arg_max(action, ("at", review_id)) AS action, max("at") AS "at" FROM v GROUP BY 1)
SELECT c.id, CASE WHEN l.id IS NULL THEN lower(trim(c.status)) WHEN l.action = 'approve' THEN 'approved' ELSE 'rejected' END AS status,
       l."at" AS decided_at
FROM data_discovery c LEFT JOIN l ON l.id = c.id
