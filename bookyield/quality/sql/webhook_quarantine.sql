SELECT DISTINCT source_file, account_id,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN event IS NULL OR event NOT IN ('invitee.created', 'invitee.canceled', 'invitee_no_show.created')
            THEN 'unknown_event'
        WHEN invitee_uri IS NULL THEN 'no_invitee_uri'
        WHEN event_type_uri IS NULL THEN 'no_event_type'
        WHEN created_at IS NULL THEN 'bad_created_at'
        WHEN start_at IS NULL THEN 'bad_start_time'
        WHEN end_at IS NULL OR end_at <= start_at THEN 'bad_end_time'
    END AS reason
FROM all_webhooks
WHERE NOT landed AND reason IS NOT NULL
