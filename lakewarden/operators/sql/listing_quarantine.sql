-- Listing rows that fail a check, with the first failing check.
SELECT * FROM (
  SELECT scan_id, storage_type, account, container, full_path,
         CASE WHEN ends_with(full_path, '/') THEN 'directory'
              WHEN size < 0 THEN 'negative_size'
              WHEN trim(replace(coalesce(etag, ''), '"', ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'missing_etag'
              WHEN last_modified > listed_at THEN 'future_modified' END AS reason
  FROM listings)
WHERE reason IS NOT NULL
