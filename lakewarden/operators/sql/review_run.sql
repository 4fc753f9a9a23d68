-- Decisions and files per outcome: invalid, or the action of a valid decision.
WITH d AS (SELECT DISTINCT ON (review_id) * FROM review_decisions ORDER BY review_id),
o AS (
  SELECT *, CASE WHEN reviewer IS NULL OR trim(reviewer, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'invalid'
                 WHEN discovery_id NOT IN (SELECT id FROM data_discovery) THEN 'invalid' ELSE action END AS outcome
  FROM d)
SELECT outcome, count(*) AS decisions, count(DISTINCT discovery_id) AS files FROM o GROUP BY outcome
