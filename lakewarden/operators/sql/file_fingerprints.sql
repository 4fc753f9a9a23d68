-- Listing fingerprint per scan and file: sha256 of etag_size_modified-time, first 32 hex digits.
WITH i AS (
  SELECT scan_id, storage_type, account, container, full_path,
         arg_min(size, listed_at) AS size, arg_min(last_modified, listed_at) AS last_modified,
         arg_min(coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''), listed_at) AS etag
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL
)
SELECT scan_id, storage_type, account, container, full_path, etag,
       substr(sha256(etag || '_' || size::VARCHAR || '_' || coalesce(strftime(last_modified, '%Y-%m-%dT%H:%M:%S'), '')), 1, 32) AS file_hash
FROM i
