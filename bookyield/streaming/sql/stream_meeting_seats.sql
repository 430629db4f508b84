SELECT event_uri, count(*) FILTER (came) AS booked, count(*) FILTER (went) AS canceled,
    count(*) FILTER (came AND NOT went) AS seats_taken
FROM (
    SELECT event_uri, bool_or(event = 'invitee.created') AS came, bool_or(event = 'invitee.canceled') AS went
    FROM stored_documents
    WHERE event IN ('invitee.created', 'invitee.canceled') AND invitee_uri IS NOT NULL AND event_uri IS NOT NULL
    GROUP BY event_uri, invitee_uri
)
GROUP BY event_uri
