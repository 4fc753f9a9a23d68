-- The catalog after folding every scan in time order: one row per passing file.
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
, o AS (
  SELECT i.scan_id, i.storage_type, i.account, i.container, i.full_path, i.size, i.last_modified, i.listed_at,
         lag(i.size) OVER w AS p_size, lag(i.last_modified) OVER w AS p_lm, row_number() OVER w AS rn
  FROM inv i JOIN passing p USING (scan_id, storage_type, account, container, full_path)
  WINDOW w AS (PARTITION BY i.storage_type, i.account, i.container, i.full_path ORDER BY i.listed_at, i.scan_id)
), ch AS (
  SELECT o.*, s.sid, s.s_disc, s.s_checked,
         CASE WHEN rn = 1 AND s.sid IS NULL THEN 'new'
              WHEN rn = 1 AND (o.size IS DISTINCT FROM s.s_size OR o.last_modified IS DISTINCT FROM s.s_lm) THEN 'content_changed'
              WHEN rn > 1 AND (o.size IS DISTINCT FROM p_size OR o.last_modified IS DISTINCT FROM p_lm) THEN 'content_changed'
              ELSE 'unchanged' END AS change
  FROM o LEFT JOIN stored s USING (storage_type, account, container, full_path)
)
SELECT storage_type, account, container, full_path,
       coalesce(any_value(sid), (('0x' || substr(sha256(storage_type || chr(31) || account || chr(31) || container || chr(31) || full_path), 1, 16))::UBIGINT & 9223372036854775807)::BIGINT) AS id,
       CASE WHEN any_value(sid) IS NOT NULL THEN any_value(s_disc) ELSE min(listed_at) FILTER (WHERE change = 'new') END AS discovered_at,
       arg_max(size, (listed_at, scan_id)) AS file_size_bytes,
       arg_max(last_modified, (listed_at, scan_id)) AS file_last_modified,
       coalesce(max(listed_at) FILTER (WHERE change IN ('new', 'content_changed')), any_value(s_checked)) AS last_checked_at,
       count(*) FILTER (WHERE change = 'content_changed') AS changes
FROM ch GROUP BY storage_type, account, container, full_path
