-- Distinct files found under every scan root, zero for empty roots.
WITH blob AS (SELECT * FROM scan_configs WHERE storage_type <> 'azure_datalake'),
named AS (SELECT config_id, storage_type, account, unnest(containers) AS container, folders FROM blob WHERE len(containers) > 0),
every AS (
  SELECT b.config_id, b.storage_type, b.account, c.container, b.folders
  FROM blob b JOIN (SELECT DISTINCT account, storage_type, container FROM storage_containers) c USING (account, storage_type)
  WHERE len(b.containers) = 0),
roots0 AS (
  SELECT config_id, storage_type, account, container, unnest(CASE WHEN len(folders) > 0 THEN folders ELSE [''] END) AS folder
  FROM (SELECT * FROM named UNION ALL SELECT * FROM every)),
lake AS (SELECT config_id, storage_type, account, trim(unnest(datalake_paths)) AS uri FROM scan_configs WHERE storage_type = 'azure_datalake'),
roots AS (
  SELECT DISTINCT config_id, storage_type, account, container, regexp_replace(trim(folder), '/+$', '') AS folder FROM roots0
  UNION
  SELECT DISTINCT config_id, storage_type, account, regexp_extract(uri, '^[^:]+://([^@/]*)@', 1),
         regexp_replace(regexp_replace(regexp_extract(uri, '^[^:]+://[^@/]*@[^/]*(/.*)?$', 1), '^/+', ''), '/+$', '') FROM lake),
files AS (SELECT storage_type, account, container, full_path, max(listed_at) AS last FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL)
SELECT r.config_id, r.storage_type, r.account, r.container, r.folder, count(f.full_path) AS files, max(f.last) AS last_listed_at
FROM roots r LEFT JOIN files f ON f.storage_type = r.storage_type AND f.account = r.account AND f.container = r.container
     AND (r.folder = '' OR starts_with(f.full_path, r.folder || '/'))
GROUP BY ALL
