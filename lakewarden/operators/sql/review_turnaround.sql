-- Hours from discovery to the first valid decision, per environment.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id),
v AS (SELECT * FROM d WHERE reviewer IS NOT NULL AND trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) <> ''
      AND discovery_id IN (SELECT id FROM data_discovery)),
f AS (SELECT discovery_id AS id, min("at") AS first_at FROM v GROUP BY 1),
w AS (SELECT coalesce(lower(trim(c.environment)), '') AS environment,
             (epoch_us(f.first_at) - epoch_us(c.discovered_at)) / 3600000000.0 AS wait
      FROM f JOIN data_discovery c ON c.id = f.id)
SELECT environment, count(*) AS files, avg(wait) AS avg_hours, max(wait) AS max_hours FROM w GROUP BY 1
