-- Twenty files with the most versions (runs of equal size, modified time and etag per scan row).
WITH i AS (
  SELECT scan_id, storage_type, account, container, full_path,
         arg_min(size, (listed_at, folder_path)) AS size, arg_min(last_modified, (listed_at, folder_path)) AS lm,
         arg_min(coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''), (listed_at, folder_path)) AS e, min(listed_at) AS listed_at
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL),
p AS (
  SELECT *, lag((size, lm, e)) OVER (PARTITION BY storage_type, account, container, full_path ORDER BY listed_at, scan_id) AS prev
  FROM i),
v AS (
  SELECT storage_type, account, container, full_path,
         count(*) FILTER (WHERE prev IS NULL OR prev IS DISTINCT FROM (size, lm, e)) AS versions, min(listed_at) AS first_seen
  FROM p GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY versions DESC, storage_type COLLATE "C", account COLLATE "C", container COLLATE "C", full_path COLLATE "C"))::INTEGER AS rank,
       storage_type, account, container, full_path, versions, first_seen
FROM v ORDER BY rank LIMIT 20
