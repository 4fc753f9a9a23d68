-- Current state of each file: values of the latest observation, first and last sighting, scans.
WITH r AS (
  SELECT *, coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), '') AS e
  FROM listings WHERE NOT ends_with(full_path, '/')
)
SELECT storage_type, account, container, full_path,
       arg_max(size, (listed_at, last_modified, e)) AS size,
       arg_max(last_modified, (listed_at, last_modified, e)) AS last_modified,
       arg_max(e, (listed_at, last_modified, e)) AS etag,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
       count(DISTINCT scan_id) AS scans
FROM r GROUP BY ALL
