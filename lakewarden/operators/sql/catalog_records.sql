-- Pending rows for passing files the catalog does not hold, with labels of the smallest passing config.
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
), passing AS (
  SELECT k.scan_id, k.storage_type, k.account, k.container, k.full_path, min(r.config_id) AS config_id
  FROM keys k JOIN rules r ON k.account = r.account AND k.storage_type = r.storage_type
  WHERE (r.rule_container IS NULL OR r.rule_container = k.container)
    AND (r.folder IS NULL OR r.folder = '' OR starts_with(k.full_path, r.folder || '/'))
    AND (r.file_extensions IS NULL OR len(r.file_extensions) = 0
         OR len(list_filter(r.file_extensions, lambda e: ends_with(lower(k.full_path), lower(e)))) > 0)
  GROUP BY ALL
), inv AS (
  SELECT scan_id, storage_type, account, container, full_path,
         min(folder_path) AS folder_path,
         arg_min(name, (listed_at, folder_path)) AS name,
         arg_min(size, (listed_at, folder_path)) AS size,
         arg_min(last_modified, (listed_at, folder_path)) AS last_modified,
         min(listed_at) AS listed_at
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL
), cat AS (
  SELECT *, coalesce(json_extract_string(storage_location, '$.container.name'), json_extract_string(storage_location, '$.filesystem.name')) AS cat_container
  FROM data_discovery WHERE json_valid(storage_location)
), stored AS (
  SELECT c.storage_type, c.storage_identifier AS account, c.cat_container AS container, c.storage_path AS full_path,
         c.id AS sid, c.file_size_bytes AS s_size, c.file_last_modified AS s_lm, c.discovered_at AS s_disc, c.last_checked_at AS s_checked
  FROM cat c JOIN (SELECT storage_type, storage_identifier, cat_container, storage_path, min(id) AS id FROM cat
                   WHERE cat_container IS NOT NULL GROUP BY ALL) b ON b.id = c.id
)
, unknown AS (
  SELECT p.storage_type, p.account, p.container, p.full_path, min(p.config_id) AS config_id
  FROM passing p LEFT JOIN stored s USING (storage_type, account, container, full_path)
  WHERE s.sid IS NULL GROUP BY ALL
), facts AS (
  SELECT storage_type, account, container, full_path,
         arg_max(name, (listed_at, last_modified)) AS file_name, arg_max(size, (listed_at, last_modified)) AS file_size_bytes,
         arg_max(last_modified, (listed_at, last_modified)) AS file_last_modified, min(listed_at) AS discovered_at
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL
), first_scan AS (
  SELECT storage_type, account, container, full_path, arg_min(folder_path, (listed_at, scan_id)) AS folder FROM inv GROUP BY ALL
), j AS (
  SELECT u.*, f.file_name, f.file_size_bytes, f.file_last_modified, f.discovered_at, fs.folder,
         c.environment, c.env_type AS cfg_env, c.data_source_type,
         lower(u.account) AS la, lower(u.container) AS lc, lower(coalesce(fs.folder, '')) AS lf
  FROM unknown u JOIN facts f USING (storage_type, account, container, full_path)
  JOIN first_scan fs USING (storage_type, account, container, full_path)
  JOIN scan_configs c ON c.config_id = u.config_id
)
SELECT (('0x' || substr(sha256(storage_type || chr(31) || account || chr(31) || container || chr(31) || full_path), 1, 16))::UBIGINT & 9223372036854775807)::BIGINT AS id,
       storage_type, account, container, full_path AS storage_path, file_name, file_size_bytes, file_last_modified, discovered_at,
       'pending' AS status, 'pending_review' AS approval_status, true AS is_visible, true AS is_active, environment,
       CASE WHEN trim(coalesce(cfg_env, '')) <> '' THEN cfg_env
            WHEN contains(la, 'prod') THEN 'production' WHEN contains(la, 'dev') OR contains(la, 'test') THEN 'development'
            WHEN contains(lc, 'prod') THEN 'production' WHEN contains(lc, 'dev') OR contains(lc, 'test') THEN 'development'
            WHEN contains(lf, 'prod') THEN 'production' WHEN contains(lf, 'dev') OR contains(lf, 'test') THEN 'development'
            ELSE 'production' END AS env_type,
       data_source_type
FROM j
