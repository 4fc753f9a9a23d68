-- New catalog rows per day and the running total.
WITH d AS (SELECT CAST(discovered_at AS DATE) AS day, count(*) AS discovered FROM data_discovery GROUP BY 1)
SELECT day, discovered, (sum(discovered) OVER (ORDER BY day))::BIGINT AS running_total FROM d
