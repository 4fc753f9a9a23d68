-- Failed reads per account and trimmed message.
SELECT account, trim(error) AS error, count(*) AS samples,
       count(DISTINCT (storage_type, account, container, full_path)) AS files
FROM file_samples WHERE error IS NOT NULL AND trim(error) <> '' GROUP BY ALL
