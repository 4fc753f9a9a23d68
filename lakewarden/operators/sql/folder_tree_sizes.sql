-- Files and bytes beneath every folder of the current file state.
WITH r AS (
  SELECT storage_type, account, container, full_path,
         arg_max(size, (listed_at, last_modified, coalesce(regexp_replace(etag, '^"(.*)"$', '\1'), ''))) AS size
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL),
p AS (
  SELECT storage_type, account, container, size, string_split(full_path, '/') AS segs FROM r),
f AS (
  SELECT storage_type, account, container, size, d AS depth,
         CASE WHEN d = 0 THEN '' ELSE array_to_string(segs[1:d], '/') END AS folder
  FROM p, range(0, len(segs)) t(d))
SELECT storage_type, account, container, folder, min(depth)::INTEGER AS depth, count(*) AS files, sum(size)::BIGINT AS bytes
FROM f GROUP BY storage_type, account, container, folder
