SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, marketing_channel, count(*) AS bookings,
    count(old_invitee) AS rebookings
FROM (
    SELECT date_trunc('hour', created_at) - to_hours(unnest(range(6))) AS window_start, marketing_channel, old_invitee
    FROM creations
    WHERE created_at IS NOT NULL
)
GROUP BY ALL
