SELECT day AS event_date, coalesce(event, '(none)') AS webhook_event_type,
    coalesce(marketing_channel, 'other') AS source, count(*) AS webhooks
FROM stored_documents
WHERE day IS NOT NULL
GROUP BY ALL
