SELECT source_file, doc ->> '$.created_at' AS webhook_received_at, doc ->> '$.payload.email' AS invitee_email,
    marketing_channel AS marketing_campaign, start_time AS event_start_time
FROM creations
ORDER BY source_file DESC
LIMIT 1000
