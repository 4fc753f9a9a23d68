-- Scan roots: containers (or every known container) times folders, plus data-lake URIs.
WITH blob AS (SELECT * FROM scan_configs WHERE storage_type <> 'azure_datalake'),
named AS (SELECT config_id, storage_type, account, unnest(containers) AS container, folders FROM blob WHERE len(containers) > 0),
every AS (
  SELECT b.config_id, b.storage_type, b.account, c.container, b.folders
  FROM blob b JOIN (SELECT DISTINCT account, storage_type, container FROM storage_containers) c USING (account, storage_type)
  WHERE len(b.containers) = 0),
roots AS (
  SELECT config_id, storage_type, account, container,
         unnest(CASE WHEN len(folders) > 0 THEN folders ELSE [''] END) AS folder
  FROM (SELECT * FROM named UNION ALL SELECT * FROM every)),
lake AS (SELECT config_id, storage_type, account, trim(unnest(datalake_paths)) AS uri FROM scan_configs WHERE storage_type = 'azure_datalake')
SELECT DISTINCT config_id, storage_type, account, container, regexp_replace(trim(folder), '/+$', '') AS folder FROM roots
UNION
SELECT DISTINCT config_id, storage_type, account,
       regexp_extract(uri, '^[^:]+://([^@/]*)@', 1) AS container,
       regexp_replace(regexp_replace(regexp_extract(uri, '^[^:]+://[^@/]*@[^/]*(/.*)?$', 1), '^/+', ''), '/+$', '') AS folder
FROM lake
