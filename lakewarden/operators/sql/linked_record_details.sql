-- Detail fields of every record that a mail names, with the number of mails, and ids the catalog lacks.
WITH c AS (
  SELECT id, file_name, status,
         CASE WHEN schema_version IS NULL OR trim(schema_version) = '' THEN '1.0' ELSE schema_version END AS schema_version,
         coalesce(CASE WHEN json_valid(storage_data_metadata)
                       THEN json_extract_string(storage_data_metadata, '$.business_metadata.classification.data_classification') END, 'Internal') AS classification,
         coalesce(file_size_bytes, 0) AS s
  FROM data_discovery),
u AS (SELECT *, CASE WHEN s < 1024 THEN 0 WHEN s < 1048576 THEN 1 WHEN s < 1073741824 THEN 2 WHEN s < 1099511627776 THEN 3 ELSE 4 END AS unit FROM c),
details AS (
  SELECT id, file_name, status, schema_version, classification,
         CASE WHEN s = 0 THEN '0 Bytes'
              ELSE regexp_replace(regexp_replace(round(s::DECIMAL(38, 0) / pow(1024, unit)::DECIMAL(38, 0), 2)::DECIMAL(38, 2)::VARCHAR, '0+$', ''), '\.$', '')
                   || ' ' || ['Bytes', 'KB', 'MB', 'GB', 'TB'][unit + 1] END AS size_text
  FROM u),
named AS (SELECT DISTINCT delivery_id, unnest(discovery_ids) AS id FROM mail_deliveries)
SELECT n.id, d.id IS NOT NULL AS found, any_value(d.file_name) AS file_name, any_value(d.status) AS status,
       any_value(d.schema_version) AS schema_version, any_value(d.classification) AS classification,
       any_value(d.size_text) AS size_text, count(*) AS mails
FROM named n LEFT JOIN details d ON d.id = n.id
WHERE n.id IS NOT NULL GROUP BY n.id, d.id
