-- Valid decisions per trimmed reviewer.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id),
v AS (SELECT * FROM d WHERE reviewer IS NOT NULL AND trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) <> ''
      AND discovery_id IN (SELECT id FROM data_discovery))
SELECT trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) AS reviewer,
       count(*) FILTER (WHERE action = 'approve') AS approvals,
       count(*) FILTER (WHERE action = 'reject') AS rejections,
       count(DISTINCT discovery_id) AS files, max("at") AS last_at
FROM v GROUP BY 1
