-- Name, extension, format and latest content type of every listed file.
WITH r AS (
  SELECT storage_type, account, container, full_path, arg_max(struct_pack(c := content_type), (listed_at, last_modified)).c AS ct
  FROM listings WHERE NOT ends_with(full_path, '/') GROUP BY ALL
), n AS (SELECT *, regexp_extract(full_path, '[^/]*$') AS name FROM r)
SELECT storage_type, account, container, full_path, name,
       CASE WHEN contains(name, '.') THEN '.' || regexp_extract(name, '[^.]*$') ELSE '' END AS extension,
       CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '[^.]*$')) ELSE 'unknown' END AS format,
       CASE WHEN ct IS NULL OR trim(ct) = '' THEN 'application/octet-stream' ELSE ct END AS content_type
FROM n
