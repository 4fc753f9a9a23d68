-- Listing rows received more than 15 minutes after they were listed.
SELECT scan_id, storage_type, account, container, full_path, listed_at, received_at,
       floor((epoch_us(received_at) - epoch_us(listed_at)) / 1000000)::BIGINT AS delay_seconds
FROM listings
WHERE received_at > listed_at + INTERVAL 15 MINUTE
