-- Page 1 (size 50) of visible, active rows, newest first.
WITH r AS (
  SELECT id, discovered_at, row_number() OVER (ORDER BY discovered_at DESC, id) AS position, count(*) OVER () AS total
  FROM data_discovery WHERE coalesce(is_active, false) AND coalesce(is_visible, false))
SELECT id, position, discovered_at, total, ceil(total / 50)::BIGINT AS total_pages, 100 < total AS has_next, true AS has_prev
FROM r WHERE position BETWEEN 51 AND 100
