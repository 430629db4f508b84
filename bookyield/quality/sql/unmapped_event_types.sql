SELECT event_type_uri, count(DISTINCT invitee_uri) AS bookings,
    count(DISTINCT invitee_uri) FILTER (trim(tracking ->> 'utm_source', ' ') <> '') AS tracked_bookings,
    min(created_at) AS first_booked_at, max(created_at) AS last_booked_at
FROM stored_documents
WHERE event = 'invitee.created' AND invitee_uri IS NOT NULL AND event_type_uri IS NOT NULL AND marketing_channel IS NULL
GROUP BY event_type_uri
