SELECT source_file, file_size_bytes, s3_last_modified, account_id,
    doc IS NOT NULL AS well_formed,
    doc ->> 'created_at' AS webhook_received_at,
    doc ->> 'created_by' AS webhook_created_by,
    event AS webhook_event_type,
    payload ->> 'email' AS invitee_email,
    payload ->> 'first_name' AS invitee_first_name,
    payload ->> 'last_name' AS invitee_last_name,
    payload ->> 'name' AS invitee_full_name,
    payload ->> 'status' AS invitee_status,
    payload ->> 'timezone' AS invitee_timezone,
    payload ->> 'rescheduled' AS is_rescheduled,
    event_uri,
    meeting ->> 'name' AS event_name,
    start_time AS event_start_time,
    meeting ->> 'end_time' AS event_end_time,
    meeting ->> 'status' AS event_status,
    event_type_uri,
    phone_number,
    tracking ->> 'utm_campaign' AS utm_campaign,
    tracking ->> 'utm_source' AS utm_source,
    tracking ->> 'utm_medium' AS utm_medium,
    tracking ->> 'utm_content' AS utm_content,
    tracking ->> 'utm_term' AS utm_term,
    payload ->> 'cancel_url' AS cancel_url,
    payload ->> 'reschedule_url' AS reschedule_url,
    invitee_uri,
    old_invitee AS old_invitee_uri,
    payload ->> 'new_invitee' AS new_invitee_uri,
    created_at, start_at, end_at, person, rescheduled,
    CASE WHEN json_type(form) = 'ARRAY' THEN
        list_transform(json_extract(form, '$[*]'), lambda entry:
            if(json_type(entry) = 'OBJECT', {'question': entry ->> 'question', 'answer': entry ->> 'answer'}, NULL))
    END AS answers,
    coalesce(json_type(meeting) = 'OBJECT', false) AS has_meeting
FROM (
    SELECT *, doc -> 'payload' AS payload, payload -> 'scheduled_event' AS meeting,
        payload -> 'questions_and_answers' AS form
    FROM all_webhooks
    WHERE NOT landed
)
