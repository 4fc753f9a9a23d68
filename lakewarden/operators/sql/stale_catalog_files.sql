-- Active catalog rows whose key matches no listed file.
WITH keys AS (SELECT DISTINCT storage_type, account, container, full_path FROM listings WHERE NOT ends_with(full_path, '/')),
c AS (
  SELECT id, storage_type, storage_identifier, storage_path, discovered_at,
         CASE WHEN json_valid(storage_location) THEN coalesce(json_extract_string(storage_location, '$.container.name'),
                                                            json_extract_string(storage_location, '$.filesystem.name')) END AS container
  FROM data_discovery WHERE is_active)
SELECT id, storage_type, storage_identifier, storage_path, discovered_at FROM c
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.storage_type = c.storage_type AND k.account = c.storage_identifier
                  AND k.container = c.container AND k.full_path = c.storage_path)
