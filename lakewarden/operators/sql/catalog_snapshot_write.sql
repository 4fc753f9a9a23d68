-- Rows written per storage type when every status is allowed.
SELECT storage_type, count(*) AS row_count FROM data_discovery GROUP BY storage_type
