-- Top-level folders with at least 1% of all listing rows (exact counts).
WITH c AS (
  SELECT account, container, CASE WHEN contains(full_path, '/') THEN split_part(full_path, '/', 1) ELSE '' END AS top, count(*) AS rows_estimate
  FROM listings GROUP BY ALL)
SELECT * FROM c WHERE rows_estimate >= 0.01 * (SELECT count(*) FROM listings)
