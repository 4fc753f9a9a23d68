-- Five largest current files per account.
WITH r AS (
  SELECT storage_type, account, container, full_path,
         arg_max(size, (listed_at, last_modified, coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''))) AS size,
         arg_max(last_modified, (listed_at, last_modified, coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''))) AS last_modified
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY size DESC, storage_type COLLATE "C", container COLLATE "C", full_path COLLATE "C") AS rank FROM r)
SELECT account, rank::INTEGER AS rank, storage_type, container, full_path, size, last_modified FROM k WHERE rank <= 5
