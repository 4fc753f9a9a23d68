-- Files and bytes per account, container and format of the current file state.
WITH r AS (
  SELECT storage_type, account, container, full_path, arg_max(size, (listed_at, last_modified, coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''))) AS size
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL),
n AS (SELECT *, regexp_extract(full_path, '[^/]*$') AS name FROM r)
SELECT account, container, CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE 'unknown' END AS format,
       count(*) AS files, sum(size)::BIGINT AS bytes
FROM n GROUP BY ALL
