-- Unnotified files found in the 20 minutes up to 2024-01-01 00:00:00, newest first.
WITH r AS (
  SELECT id, coalesce(CASE WHEN json_valid(file_metadata) THEN json_extract_string(file_metadata, '$.basic.name') END, 'unknown') AS file_name,
         storage_path, environment, data_source_type, discovered_at
  FROM data_discovery
  WHERE notification_sent_at IS NULL AND discovered_at >= TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 20 MINUTE)
SELECT id, (row_number() OVER (ORDER BY discovered_at DESC, id))::INTEGER AS position, file_name, storage_path, environment, data_source_type,
       strftime(discovered_at, '%Y-%m-%d %H:%M:%S') AS discovered_text, '/discovery?id=' || id::VARCHAR AS link,
       'New Data Discovered - ' || (count(*) OVER ())::VARCHAR || ' file(s)' AS subject
FROM r
