SELECT DISTINCT invitee_uri, marketing_channel AS marketing_campaign, doc ->> '$.created_at' AS webhook_received_at,
    doc ->> '$.payload.email' AS invitee_email, start_time AS event_start_time
FROM creations
WHERE invitee_uri IS NOT NULL
