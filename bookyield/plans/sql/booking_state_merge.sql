SELECT invitee_uri, account_id, marketing_channel,
    CASE event
        WHEN 'invitee.canceled' THEN if(rescheduled, 'rescheduled', 'canceled')
        WHEN 'invitee_no_show.created' THEN 'no_show'
        ELSE 'active'
    END AS state,
    min(created_at) FILTER (event = 'invitee.created') OVER (PARTITION BY invitee_uri) AS booked_at,
    min(created_at) FILTER (event = 'invitee.canceled') OVER (PARTITION BY invitee_uri) AS canceled_at
FROM (
    SELECT *, list_position(['invitee.canceled', 'invitee_no_show.created', 'invitee.created'], event) AS precedence
    FROM all_webhooks
)
WHERE invitee_uri IS NOT NULL AND marketing_channel IS NOT NULL AND precedence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY precedence, source_file, raw_json, account_id) = 1
