-- Page 1 (size 50) of visible, active, pending production rows whose name or path contains '.csv', newest first.
WITH r AS (
  SELECT id, row_number() OVER (ORDER BY discovered_at DESC, id) AS position, file_name, storage_path, discovered_at
  FROM data_discovery
  WHERE coalesce(is_active, false) AND coalesce(is_visible, false)
    AND strip_accents(lower(trim(status))) = 'pending' AND strip_accents(lower(trim(environment))) = 'prod'
    AND (file_name ILIKE '%.csv%' OR storage_path ILIKE '%.csv%')),
t AS (SELECT count(*) AS total FROM r),
p AS (SELECT * FROM r WHERE position BETWEEN 51 AND 100)
SELECT id, position, file_name, storage_path, discovered_at, total, ceil(total / 50)::BIGINT AS total_pages,
       100 < total AS has_next, true AS has_prev
FROM t LEFT JOIN p ON true
