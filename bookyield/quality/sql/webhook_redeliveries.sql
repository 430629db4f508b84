SELECT event AS webhook_event_type, invitee_uri, count(*) AS stored_rows, count(DISTINCT source_file) AS files,
    min(source_file) AS first_file, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM stored_documents
WHERE event IS NOT NULL AND invitee_uri IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
