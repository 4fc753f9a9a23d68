-- Catalog rows whose location text holds an account key, and the account the secret names.
SELECT id, storage_identifier,
       CASE WHEN contains(storage_location, 'AccountName=') THEN regexp_extract(storage_location, 'AccountName=([^;]*)', 1) END AS secret_account,
       (CASE WHEN contains(storage_location, 'AccountName=') THEN regexp_extract(storage_location, 'AccountName=([^;]*)', 1) END) IS DISTINCT FROM storage_identifier
         OR NOT contains(storage_location, 'AccountName=') AS mismatch
FROM data_discovery WHERE contains(lower(storage_location), 'accountkey=')
