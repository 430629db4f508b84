SELECT marketing_channel,
    coalesce(nullif(lower(trim(tracking ->> 'utm_source', ' ')), ''), '(none)') AS utm_source,
    coalesce(nullif(lower(trim(tracking ->> 'utm_medium', ' ')), ''), '(none)') AS utm_medium,
    count(*) AS bookings, count(*) / sum(count(*)) OVER (PARTITION BY marketing_channel) AS channel_share
FROM unique_bookings
GROUP BY 1, 2, 3
