-- Distinct review requests that lack a reviewer or name an unknown catalog id.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id)
SELECT review_id, discovery_id, action,
       CASE WHEN reviewer IS NULL OR trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank_reviewer' ELSE 'unknown_id' END AS reason
FROM d
WHERE reviewer IS NULL OR trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) = ''
   OR discovery_id NOT IN (SELECT id FROM data_discovery)
