SELECT count(*) AS files, ['data-gov@example.com', 'lake-owners@example.org'] AS recipients,
       count(m.id) AS marked, count(m.id) > 0 AS sent
FROM (SELECT id FROM data_discovery
      WHERE notification_sent_at IS NULL AND discovered_at >= TIMESTAMP '2024-01-01' - INTERVAL 20 MINUTE) AS digest
LEFT JOIN (SELECT DISTINCT unnest(discovery_ids) AS id FROM mail_deliveries WHERE status = 'delivered') AS m
       ON m.id = digest.id
