-- Files whose latest non-empty samples are byte-identical, grouped by content.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY storage_type, account, container, full_path ORDER BY scan_id DESC, sampled_at DESC, sample) AS rn
  FROM file_samples WHERE sample IS NOT NULL AND octet_length(sample) > 0)
SELECT substr(sha256(sample), 1, 32) AS sample_hash, count(*) AS files,
       list_sort(list(account || '/' || container || '/' || full_path)) AS paths
FROM s WHERE rn = 1 GROUP BY sample
HAVING count(*) >= 2
