SELECT
    doc ->> '$.created_at' AS webhook_received_at,
    doc ->> '$.created_by' AS webhook_created_by,
    event AS webhook_event_type,
    doc ->> '$.payload.email' AS invitee_email,
    doc ->> '$.payload.first_name' AS invitee_first_name,
    doc ->> '$.payload.last_name' AS invitee_last_name,
    doc ->> '$.payload.name' AS invitee_full_name,
    doc ->> '$.payload.status' AS invitee_status,
    doc ->> '$.payload.timezone' AS invitee_timezone,
    doc ->> '$.payload.rescheduled' AS is_rescheduled,
    event_uri,
    doc ->> '$.payload.scheduled_event.name' AS event_name,
    start_time AS event_start_time,
    doc ->> '$.payload.scheduled_event.end_time' AS event_end_time,
    doc ->> '$.payload.scheduled_event.status' AS event_status,
    event_type_uri,
    marketing_channel AS marketing_campaign,
    phone_number,
    tracking ->> 'utm_campaign' AS utm_campaign,
    tracking ->> 'utm_source' AS utm_source,
    tracking ->> 'utm_medium' AS utm_medium,
    tracking ->> 'utm_content' AS utm_content,
    tracking ->> 'utm_term' AS utm_term,
    doc ->> '$.payload.cancel_url' AS cancel_url,
    doc ->> '$.payload.reschedule_url' AS reschedule_url,
    invitee_uri,
    source_file,
    file_size_bytes,
    s3_last_modified
FROM creations
