-- Catalog keys stored under two or more ids.
WITH c AS (
  SELECT id, storage_type, storage_identifier, storage_path,
         CASE WHEN json_valid(storage_location) THEN coalesce(json_extract_string(storage_location, '$.container.name'),
                                                            json_extract_string(storage_location, '$.filesystem.name')) END AS container
  FROM data_discovery)
SELECT storage_type, storage_identifier, container, storage_path, list_sort(list(id)) AS ids, min(id) AS kept_id
FROM c GROUP BY ALL HAVING count(*) >= 2
