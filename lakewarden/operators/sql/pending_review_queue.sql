-- Visible, active pending rows, oldest first, with age in hours at 2024-01-01 00:00:00.
SELECT id, row_number() OVER (ORDER BY discovered_at, id) AS position, discovered_at,
       floor((epoch(TIMESTAMP '2024-01-01 00:00:00') - epoch(discovered_at)) / 3600)::BIGINT AS age_hours
FROM data_discovery
WHERE coalesce(is_active, false) AND coalesce(is_visible, false) AND lower(trim(status)) = 'pending'
