-- Latest valid decision per catalog id, with visibility, slots and history size.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id),
v AS (SELECT * FROM d WHERE reviewer IS NOT NULL AND trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) <> ''
      AND discovery_id IN (SELECT id FROM data_discovery)),
f AS (
  SELECT discovery_id AS id, arg_max(action, ("at", review_id)) AS action, arg_max(reviewer, ("at", review_id)) AS reviewer,
         arg_max(struct_pack(r := role), ("at", review_id)).r AS role, max("at") AS last_at, bool_or(action = 'reject') AS any_reject, count(*) AS n
  FROM v GROUP BY 1)
SELECT f.id,
       CASE WHEN action = 'approve' THEN 'approved' ELSE 'rejected' END AS status,
       CASE WHEN action = 'approve' THEN 'approved' ELSE 'rejected' END AS approval_status,
       CASE WHEN any_reject THEN false ELSE c.is_visible END AS is_visible,
       trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) AS decided_by,
       CASE WHEN role IS NULL OR trim(role, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'data_governor' ELSE trim(role, ' ' || chr(9) || chr(10) || chr(13)) END AS role,
       action = 'approve' AS approval_set, action = 'reject' AS rejection_set,
       (coalesce(CASE WHEN json_valid(c.approval_workflow) THEN json_array_length(c.approval_workflow, '$.history') END, 0) + n)::INTEGER AS history_count,
       last_at AS updated_at
FROM f JOIN data_discovery c ON c.id = f.id
