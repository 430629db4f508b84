SELECT DISTINCT ON (source_file) source_file, event, created_at, invitee_uri, rescheduled,
    CASE WHEN json_type(doc, '$.payload.scheduled_event') = 'OBJECT' THEN
        {'uri': event_uri, 'event_type': event_type_uri, 'start_time': start_at, 'end_time': end_at}
    END AS scheduled_event,
    CASE WHEN json_type(doc, '$.payload.questions_and_answers') = 'ARRAY' THEN
        list_transform(json_extract(doc, '$.payload.questions_and_answers[*]'), lambda entry:
            CASE WHEN json_type(entry) = 'OBJECT'
                THEN {'question': entry ->> 'question', 'answer': entry ->> 'answer'} END)
    END AS answers
FROM stored_documents
