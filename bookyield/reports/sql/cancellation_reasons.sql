SELECT marketing_channel,
    coalesce(nullif(lower(trim(doc ->> '$.payload.cancellation.canceler_type', ' ')), ''), '(none)') AS canceled_by,
    coalesce(nullif(lower(trim(doc ->> '$.payload.cancellation.reason', ' ')), ''), '(none)') AS reason,
    count(*) AS cancellations, count(*) FILTER (rescheduled) AS moved,
    count(*) FILTER (notice < 24) AS short_notice, avg(notice) AS mean_notice_hours
FROM (
    SELECT *, (epoch_us(start_at) - epoch_us(created_at)) / 3.6e9 AS notice
    FROM stored_documents
    WHERE event = 'invitee.canceled' AND invitee_uri IS NOT NULL AND marketing_channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY source_file) = 1
)
GROUP BY 1, 2, 3
