-- Visible, active rows whose name or path contains 'personal_data' (LIKE wildcards kept), ignoring case.
SELECT id, file_name, storage_path FROM data_discovery
WHERE coalesce(is_active, false) AND coalesce(is_visible, false)
  AND (file_name ILIKE '%personal_data%' OR storage_path ILIKE '%personal_data%')
