-- Earliest delivered mail per unnotified catalog id, with its cleaned recipients.
WITH e AS (
  SELECT delivery_id, sent_at, recipients, unnest(discovery_ids) AS id FROM mail_deliveries WHERE status = 'delivered'),
f AS (SELECT id, arg_min(sent_at, (sent_at, delivery_id)) AS sent_at, arg_min(recipients, (sent_at, delivery_id)) AS recipients FROM e GROUP BY 1)
SELECT f.id, f.sent_at AS notification_sent_at,
       coalesce(list_distinct_ordered, []::VARCHAR[]) AS recipients
FROM f JOIN data_discovery c ON c.id = f.id AND c.notification_sent_at IS NULL,
     LATERAL (SELECT list(r ORDER BY i) AS list_distinct_ordered FROM (
        SELECT r, min(i) AS i FROM (SELECT trim(unnest(f.recipients)) AS r, generate_subscripts(f.recipients, 1) AS i) WHERE r <> '' GROUP BY r))
