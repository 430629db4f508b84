WITH conversions AS (
    SELECT invitee_uri, account_id, marketing_channel, created_at AS booked_at, sha256(person) AS email_sha256,
        sha256(nullif(regexp_extract(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^\d{7,15}$'), ''))
            AS phone_sha256,
        1 + landed::INT AS booked_in
    FROM all_webhooks
    WHERE event = 'invitee.created' AND marketing_channel IS NOT NULL AND invitee_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY landed, source_file) = 1
),
cancellations AS (
    SELECT invitee_uri, min(1 + landed::INT) AS canceled_in FROM all_webhooks WHERE event = 'invitee.canceled' GROUP BY 1
),
actions AS (
    SELECT *, unnest([booked_in, canceled_in]) AS batch, unnest(['add', 'retract']) AS action
    FROM conversions LEFT JOIN cancellations USING (invitee_uri)
    WHERE booked_at IS NOT NULL AND coalesce(email_sha256, phone_sha256) IS NOT NULL
        AND booked_in < coalesce(canceled_in, 3)
)
SELECT batch, invitee_uri, action, account_id, marketing_channel, booked_at, email_sha256, phone_sha256
FROM actions
WHERE batch IS NOT NULL
