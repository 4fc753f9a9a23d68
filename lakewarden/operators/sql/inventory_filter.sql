-- Per-scan files under a configured root with an allowed extension; smallest passing config.
WITH keys AS (
  SELECT DISTINCT scan_id, storage_type, account, container, full_path FROM listings WHERE NOT ends_with(full_path, '/')
), b1 AS (
  SELECT config_id, storage_type, account, file_extensions, folders,
         unnest(CASE WHEN len(containers) > 0 THEN containers ELSE [NULL::VARCHAR] END) AS rule_container
  FROM scan_configs WHERE storage_type <> 'azure_datalake'
), b2 AS (
  SELECT config_id, storage_type, account, file_extensions, rule_container,
         unnest(CASE WHEN len(folders) > 0 THEN folders ELSE [NULL::VARCHAR] END) AS folder
  FROM b1
), l1 AS (
  SELECT config_id, storage_type, account, file_extensions, trim(unnest(datalake_paths)) AS uri
  FROM scan_configs WHERE storage_type = 'azure_datalake'
), rules AS (
  SELECT config_id, storage_type, account, file_extensions, rule_container, regexp_replace(trim(folder), '/+$', '') AS folder FROM b2
  UNION ALL
  SELECT config_id, storage_type, account, file_extensions,
         regexp_extract(uri, '^[^:]+://([^@/]*)@', 1),
         regexp_replace(regexp_replace(regexp_extract(uri, '^[^:]+://[^@/]*@[^/]*(/.*)?$', 1), '^/+', ''), '/+$', '')
  FROM l1
)
SELECT k.scan_id, k.storage_type, k.account, k.container, k.full_path, min(r.config_id) AS config_id
FROM keys k JOIN rules r ON k.account = r.account AND k.storage_type = r.storage_type
WHERE (r.rule_container IS NULL OR r.rule_container = k.container)
  AND (r.folder IS NULL OR r.folder = '' OR starts_with(k.full_path, r.folder || '/'))
  AND (r.file_extensions IS NULL OR len(r.file_extensions) = 0
       OR len(list_filter(r.file_extensions, lambda e: ends_with(lower(k.full_path), lower(e)))) > 0)
GROUP BY ALL
