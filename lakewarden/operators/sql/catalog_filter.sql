-- Visible, active rows with status 'Pending' and environment 'PROD', ignoring case and accents.
SELECT id, status, environment, data_source_type FROM data_discovery
WHERE coalesce(is_active, false) AND coalesce(is_visible, false)
  AND strip_accents(lower(trim(status))) = 'pending' AND strip_accents(lower(trim(environment))) = 'prod'
