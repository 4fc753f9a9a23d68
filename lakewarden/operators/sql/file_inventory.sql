-- One row per scan and file: smallest scan root, earliest listing, quotes removed from the etag.
SELECT scan_id, storage_type, account, container, full_path,
       min(folder_path) AS folder_path,
       arg_min(name, (listed_at, folder_path)) AS name,
       arg_min(size, (listed_at, folder_path)) AS size,
       arg_min(last_modified, (listed_at, folder_path)) AS last_modified,
       arg_min(coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''), (listed_at, folder_path)) AS etag,
       min(listed_at) AS listed_at
FROM listings
WHERE NOT ends_with(full_path, '/')
GROUP BY ALL
