-- Unnotified rows discovered before the 20-minute look-back of 2024-01-01 00:00:00.
SELECT id, discovered_at, floor((epoch(TIMESTAMP '2024-01-01 00:00:00') - epoch(discovered_at)) / 60)::BIGINT AS age_minutes
FROM data_discovery
WHERE notification_sent_at IS NULL AND discovered_at < TIMESTAMP '2024-01-01 00:00:00' - INTERVAL 20 MINUTE
